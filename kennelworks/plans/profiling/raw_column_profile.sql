WITH filled(dataset, row_count, column_name, non_null) AS (
    SELECT 'intakes', (SELECT count(*) FROM raw_intakes), *
    FROM (SELECT count(COLUMNS(*)) FROM raw_intakes) UNPIVOT (amount FOR measure IN (COLUMNS(*)))
    UNION ALL SELECT 'outcomes', (SELECT count(*) FROM raw_outcomes), *
    FROM (SELECT count(COLUMNS(*)) FROM raw_outcomes) UNPIVOT (amount FOR measure IN (COLUMNS(*)))
),
most_frequent AS (
    SELECT DISTINCT ON (dataset, column_name) dataset, column_name, value AS top_value, count(*) AS top_count,
        count(*) OVER (PARTITION BY dataset, column_name) AS variety
    FROM ${raw_cells} WHERE value IS NOT NULL
    GROUP BY dataset, column_name, value
    ORDER BY top_count DESC, value
)
SELECT dataset, column_name, non_null, row_count - non_null AS null_count, coalesce(variety, 0) AS distinct_values,
    top_value, top_count
FROM filled LEFT JOIN most_frequent USING (dataset, column_name)
