WITH totals AS (
    SELECT animal_type, breed_standardized, count(*) AS total_stays,
        count(*) FILTER (outcome_type = 'Adoption') AS adoptions,
        sum(length_of_stay) FILTER (outcome_type = 'Adoption') AS waited
    FROM ${animal_stays}
    GROUP BY ALL
)
SELECT * EXCLUDE (waited),
    floor(1000 * adoptions / total_stays + 0.5) / 1000 AS adoption_rate,
    floor(10 * waited / adoptions + 0.5) / 10 AS avg_days_to_adoption
FROM totals
WHERE total_stays >= 10 AND animal_type IN ('Dog', 'Cat')
