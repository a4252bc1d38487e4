WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY animal_type) AS breeds,
        row_number() OVER (PARTITION BY animal_type ORDER BY adoption_rate DESC, breed_standardized) AS place
    FROM ${gold_adoption_metrics} WHERE total_stays >= 50
)
SELECT animal_type, breed_standardized,
    CASE WHEN place <= least(8, breeds // 2) OR breeds = 1 THEN 'Most adoptable'
         WHEN place > breeds - least(8, breeds // 2) THEN 'Least adoptable' END AS adoptability,
    place::INTEGER AS rate_rank, total_stays, adoptions, adoption_rate, avg_days_to_adoption
FROM ranked
WHERE adoptability IS NOT NULL
