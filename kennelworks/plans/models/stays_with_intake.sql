-- Each stay with all columns of the intake row that it takes.
WITH arrivals AS (
    SELECT DISTINCT ON (animal_id, intake_date) *
    FROM ${silver_intakes}
    WHERE animal_id IS NOT NULL AND intake_date IS NOT NULL
    ORDER BY animal_type, breed_standardized, age_group, intake_type, intake_condition, sex_upon_intake,
        age_upon_intake, found_location, color, name, breed
),
exits AS (
    SELECT DISTINCT ON (animal_id, outcome_date) animal_id, outcome_date, outcome_type, outcome_subtype
    FROM ${silver_outcomes}
    WHERE animal_id IS NOT NULL AND outcome_date IS NOT NULL
    ORDER BY outcome_type, outcome_subtype
)
SELECT a.*, outcome_date, outcome_type, outcome_subtype, date_diff('day', intake_date, outcome_date) AS length_of_stay
FROM arrivals a ASOF JOIN exits e ON a.animal_id = e.animal_id AND a.intake_date <= e.outcome_date
WHERE NOT EXISTS (
    SELECT 1 FROM arrivals later
    WHERE later.animal_id = a.animal_id AND later.intake_date > a.intake_date AND later.intake_date <= e.outcome_date
)
