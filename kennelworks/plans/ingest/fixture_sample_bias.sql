WITH cells AS (
    UNPIVOT (
        SELECT animal_type, intake_type, intake_condition, breed, forced IS NOT NULL AS sampled
        FROM raw_intakes LEFT JOIN ${fixture_sample_export} USING (animal_id)
    ) ON animal_type, intake_type, intake_condition, breed INTO NAME column_name VALUE value
),
counts AS (
    SELECT column_name, value, count(*) AS full_rows, count(*) FILTER (sampled) AS sample_rows FROM cells GROUP BY ALL
)
SELECT *, full_rows / sum(full_rows) OVER of_column AS full_share,
    sample_rows / nullif(sum(sample_rows) OVER of_column, 0) AS sample_share
FROM counts
WINDOW of_column AS (PARTITION BY column_name)
