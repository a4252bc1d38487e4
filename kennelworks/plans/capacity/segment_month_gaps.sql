SELECT animal_type, breed_standardized, (month + INTERVAL 1 MONTH)::DATE AS gap_start,
    (next_month - INTERVAL 1 MONTH)::DATE AS gap_end,
    (date_sub('month', month, next_month) - 1)::INTEGER AS months_missing
FROM (
    SELECT *, lead(month) OVER (PARTITION BY animal_type, breed_standardized ORDER BY month) AS next_month
    FROM ${cleaned_events}
)
WHERE months_missing > 0
