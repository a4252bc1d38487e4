WITH renamed AS (
    SELECT animal_id, intake_date, s.animal_type, IF(rule_id IS NULL, breed_standardized, breed_mapped) AS breed
    FROM ${silver_intakes} s
    LEFT JOIN ${breed_rule_mapping} m ON m.breed = s.breed AND m.animal_type IS NOT DISTINCT FROM s.animal_type
),
totals AS (
    SELECT a.animal_type, a.breed AS breed_standardized, count(*) AS total_stays,
        count(*) FILTER (outcome_type = 'Adoption') AS adoptions,
        sum(length_of_stay) FILTER (outcome_type = 'Adoption') AS waited
    FROM (SELECT DISTINCT ON (animal_id, intake_date) * FROM renamed ORDER BY animal_type, breed) a
    JOIN ${animal_stays} USING (animal_id, intake_date)
    WHERE a.animal_type IN ('Dog', 'Cat')
    GROUP BY ALL
),
trial AS (
    SELECT * EXCLUDE (waited), floor(1000 * adoptions / total_stays + 0.5) / 1000 AS adoption_rate,
        floor(10 * waited / adoptions + 0.5) / 10 AS avg_days_to_adoption
    FROM totals WHERE total_stays >= 10
)
SELECT coalesce(b.animal_type, a.animal_type) AS animal_type,
    coalesce(b.breed_standardized, a.breed_standardized) AS breed_standardized,
    CASE WHEN b.total_stays IS NULL THEN 'inserted' WHEN a.total_stays IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_type,
    b.total_stays AS total_stays_before, a.total_stays AS total_stays_after,
    b.adoptions AS adoptions_before, a.adoptions AS adoptions_after,
    b.adoption_rate AS adoption_rate_before, a.adoption_rate AS adoption_rate_after,
    b.avg_days_to_adoption AS avg_days_to_adoption_before, a.avg_days_to_adoption AS avg_days_to_adoption_after
FROM ${gold_adoption_metrics} b
FULL JOIN trial a ON a.animal_type = b.animal_type AND a.breed_standardized IS NOT DISTINCT FROM b.breed_standardized
WHERE a IS DISTINCT FROM b
