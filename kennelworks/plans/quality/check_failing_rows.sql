WITH events AS (FROM ${cleaned_events})
SELECT model, 'animal_id_not_null' AS test_name, animal_id, event_date, NULL::VARCHAR AS bad_value
FROM events WHERE animal_id IS NULL
UNION ALL SELECT model, 'type_accepted', animal_id, event_date, event_type FROM events WHERE unlisted
UNION ALL SELECT model, 'age_in_days_min', animal_id, event_date, age_text FROM events WHERE age_in_days < 0
