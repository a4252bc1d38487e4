SELECT animal_type, age_group, IF(true_age < 0, 'Unborn', stage) AS birth_age_group, count(*) AS row_count,
    avg(abs(age_in_days - true_age)) AS mean_abs_error_days
FROM (SELECT *, outcome_date - date_of_birth AS true_age FROM ${silver_outcomes})
JOIN ${life_stages} ON kind = animal_type AND true_age BETWEEN from_days AND to_days
GROUP BY ALL
