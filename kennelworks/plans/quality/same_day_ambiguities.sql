WITH stays AS (FROM ${animal_stays}),
days AS (
    SELECT animal_id, event_date,
        count(*) FILTER (dataset = 'intakes') AS intakes, count(*) FILTER (dataset = 'outcomes') AS outcomes
    FROM ${cleaned_events} WHERE animal_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
)
SELECT *,
    (intakes > 1 AND EXISTS (FROM stays WHERE animal_id = days.animal_id AND intake_date = event_date))
    OR (outcomes > 1 AND EXISTS (FROM stays WHERE animal_id = days.animal_id AND outcome_date = event_date))
    AS affects_stay
FROM days
WHERE intakes > 1 OR outcomes > 1
