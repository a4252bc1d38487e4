SELECT date_trunc('month', intake_date)::DATE AS cohort_month, count(*) AS arrivals, count(outcome_date) AS completed,
    count(*) FILTER (length_of_stay <= 7) AS within_7,
    count(*) FILTER (length_of_stay <= 30) AS within_30,
    count(*) FILTER (length_of_stay <= 70) AS within_70,
    count(*) FILTER (outcome_type = 'Adoption') AS adoption,
    count(*) FILTER (outcome_type = 'Transfer') AS transfer,
    count(*) FILTER (outcome_type = 'Return to Owner') AS return_to_owner,
    count(*) FILTER (outcome_type = 'Euthanasia') AS euthanasia,
    count(outcome_date) FILTER (
        coalesce(outcome_type, '') NOT IN ('Adoption', 'Transfer', 'Return to Owner', 'Euthanasia')
    ) AS other_outcome
FROM (SELECT DISTINCT animal_id, intake_date FROM ${silver_intakes})
LEFT JOIN ${animal_stays} USING (animal_id, intake_date)
WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL
GROUP BY cohort_month
