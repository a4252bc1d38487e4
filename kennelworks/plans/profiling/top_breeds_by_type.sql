SELECT animal_type, breed, count(*) AS row_count,
    (row_number() OVER (PARTITION BY animal_type ORDER BY count(*) DESC, breed))::INTEGER AS position,
    count(*) OVER (PARTITION BY animal_type) AS distinct_breeds
FROM raw_intakes
WHERE animal_type IN ('Dog', 'Cat') AND breed IS NOT NULL
GROUP BY animal_type, breed
QUALIFY position <= 50
