WITH stays AS (FROM ${animal_stays}),
measured AS (
    SELECT
        (SELECT count(*) FROM (SELECT 1 FROM stays GROUP BY animal_id, intake_date HAVING count(*) > 1))
            AS grain_unique,
        count(*) FILTER (length_of_stay < 0) AS length_of_stay_min,
        count(*) - count(animal_id) AS animal_id_not_null,
        count(*) - count(intake_date) AS intake_date_not_null,
        count(*) - count(outcome_date) AS outcome_date_not_null,
        count(DISTINCT outcome_type) FILTER (outcome_type IN (
            SELECT event_type FROM ${cleaned_events} WHERE dataset = 'outcomes' AND unlisted
        )) AS outcome_type_accepted
    FROM stays
)
SELECT 'animal_stays' AS model, *, failures = 0 AS passed FROM measured UNPIVOT (failures FOR test_name IN (COLUMNS(*)))
