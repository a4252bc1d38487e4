SELECT animal_id, last(animal_type ORDER BY intake_date) AS animal_type, count(*) AS stays,
    sum(length_of_stay)::BIGINT AS total_days, min(intake_date) AS first_intake_date,
    max(outcome_date) AS last_outcome_date,
    list(coalesce(outcome_type, 'Unknown') ORDER BY intake_date) AS outcome_types,
    max(next_intake - outcome_date)::INTEGER AS longest_days_away
FROM (
    SELECT *, lead(intake_date) OVER (PARTITION BY animal_id ORDER BY intake_date) AS next_intake
    FROM ${animal_stays}
)
GROUP BY animal_id
