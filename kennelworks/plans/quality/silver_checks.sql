WITH measured AS (
    SELECT model,
        (count(dataset) NOT BETWEEN 70000 AND 85000)::BIGINT AS row_count,
        count(dataset) FILTER (animal_id IS NULL) AS animal_id_not_null,
        count(DISTINCT event_type) FILTER (unlisted) AS type_accepted,
        count(*) FILTER (age_in_days < 0) AS age_in_days_min,
        count(*) FILTER (age_group NOT IN ('Puppy', 'Kitten', 'Young', 'Adult', 'Senior')) AS age_group_in_set
    FROM (VALUES ('silver_intakes'), ('silver_outcomes')) models(model) LEFT JOIN ${cleaned_events} USING (model)
    GROUP BY model
)
SELECT *, failures = 0 AS passed FROM measured UNPIVOT (failures FOR test_name IN (COLUMNS(* EXCLUDE model)))
