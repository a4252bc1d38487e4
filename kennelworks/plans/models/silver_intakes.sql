SELECT DISTINCT animal_id, animal_type, intake_type, intake_condition, sex_upon_intake, age_upon_intake,
    found_location, color, name, breed, breed_cleaned, age_in_days, breed_standardized, age_group, intake_date
FROM ${judged_intakes}
WHERE reason IS NULL
