SELECT 'intakes' AS dataset, count(*) AS row_count, count(*) - count(DISTINCT r) AS duplicate_rows,
    count(*) - count(DISTINCT [animal_id]) AS repeated_ids
FROM raw_intakes r
UNION ALL SELECT 'outcomes', count(*), count(*) - count(DISTINCT r), count(*) - count(DISTINCT [animal_id])
FROM raw_outcomes r
