SELECT model, age_text, age_group, count(*) AS row_count
FROM ${cleaned_events}
WHERE age_text IS NOT NULL AND age_group IS NOT NULL
GROUP BY ALL
