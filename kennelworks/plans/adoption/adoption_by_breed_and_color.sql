SELECT animal_type, breed_standardized, color, count(*) AS total_stays, sum(adopted)::BIGINT AS adoptions,
    avg(adopted) AS adoption_rate, any_value(breed_rate) AS breed_adoption_rate
FROM (
    SELECT *, IF(outcome_type = 'Adoption', 1, 0) AS adopted,
        avg(adopted) OVER (PARTITION BY animal_type, breed_standardized) AS breed_rate
    FROM ${stays_with_intake} WHERE animal_type IN ('Dog', 'Cat')
)
GROUP BY ALL
HAVING total_stays >= 10
