SELECT dataset, animal_id, row_number() OVER in_order AS seq, event_date, event_type,
    (event_date - lag(event_date) OVER in_order)::INTEGER AS days_since_previous
FROM ${cleaned_events}
WHERE animal_id IS NOT NULL
WINDOW in_order AS (PARTITION BY dataset, animal_id ORDER BY event_date, event_type)
