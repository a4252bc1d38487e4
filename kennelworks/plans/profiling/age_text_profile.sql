SELECT dataset, value AS age_text, count(*) AS row_count,
    row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, value) AS position,
    regexp_matches(value, '[dD][aA][yY]') AS mentions_day
FROM ${raw_cells}
WHERE value IS NOT NULL AND column_name IN ('age_upon_intake', 'age_upon_outcome')
GROUP BY dataset, value
QUALIFY position <= 30 OR mentions_day
