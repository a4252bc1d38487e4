SELECT animal_id, animal_type, breed_standardized, age_group, intake_date, outcome_date, outcome_type,
    outcome_subtype, length_of_stay
FROM ${stays_with_intake}
