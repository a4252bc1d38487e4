-- The rows of both cleaned tables under common column names.
SELECT 'intakes' AS dataset, 'silver_intakes' AS model, animal_id, animal_type, breed_standardized,
    age_upon_intake AS age_text, age_in_days, age_group, intake_type AS event_type, intake_date AS event_date,
    date_trunc('month', intake_date)::DATE AS month,
    intake_type NOT IN ('Stray', 'Owner Surrender', 'Public Assist', 'Wildlife', 'Euthanasia Request') AS unlisted
FROM ${silver_intakes}
UNION ALL
SELECT 'outcomes', 'silver_outcomes', animal_id, animal_type, breed_standardized,
    age_upon_outcome, age_in_days, age_group, outcome_type, outcome_date,
    date_trunc('month', outcome_date)::DATE,
    outcome_type NOT IN (
        'Adoption', 'Transfer', 'Return to Owner', 'Euthanasia', 'Died', 'Disposal', 'Rto-Adopt', 'Missing', 'Relocate'
    )
FROM ${silver_outcomes}
