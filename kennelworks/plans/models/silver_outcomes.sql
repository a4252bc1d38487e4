SELECT DISTINCT animal_id, animal_type, outcome_type, outcome_subtype, sex_upon_outcome, age_upon_outcome,
    name, color, breed, breed_cleaned, age_in_days, breed_standardized, age_group, outcome_date, born AS date_of_birth
FROM ${judged_outcomes}
WHERE reason IS NULL
