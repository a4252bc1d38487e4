-- Each animal whose latest intake date has no outcome on or after it.
SELECT animal_id, max(event_date) AS intake_date,
    first(animal_type ORDER BY event_date DESC, animal_type) AS animal_type
FROM ${cleaned_events}
WHERE animal_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY animal_id
HAVING max(event_date) IS DISTINCT FROM max(event_date) FILTER (dataset = 'outcomes')
