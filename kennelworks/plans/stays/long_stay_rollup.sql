SELECT
    CASE grouping(animal_type, age_group, breed_standardized)
        WHEN 7 THEN 'all' WHEN 3 THEN 'type' WHEN 1 THEN 'type_age' ELSE 'type_breed' END AS level,
    animal_type, age_group, breed_standardized,
    count(*) AS stays, count(*) FILTER (length_of_stay >= 70) AS long_stays, long_stays / stays AS long_share,
    quantile_cont(length_of_stay, 0.5) AS median_days, quantile_cont(length_of_stay, 0.95) AS p95_days
FROM ${animal_stays}
GROUP BY GROUPING SETS ((), (animal_type), (animal_type, age_group), (animal_type, breed_standardized))
HAVING count(*) > 0
