SELECT animal_type, intake_type, intake_condition, outcome_type, count(*) AS stays,
    quantile_cont(length_of_stay, 0.5) AS median_days,
    stays / sum(stays) OVER (PARTITION BY animal_type, intake_type, intake_condition) AS share
FROM ${stays_with_intake}
WHERE animal_type IN ('Dog', 'Cat')
GROUP BY animal_type, intake_type, intake_condition, outcome_type
