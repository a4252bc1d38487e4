WITH stays AS (FROM ${animal_stays}),
days AS (
    SELECT dataset, animal_id, event_date, count(*) AS row_count
    FROM ${cleaned_events} WHERE animal_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
)
SELECT d.*, IF(
    EXISTS (FROM days WHERE dataset = 'outcomes' AND animal_id = d.animal_id AND event_date >= d.event_date),
    'superseded', 'no_later_outcome'
) AS reason
FROM days d ANTI JOIN stays s ON s.animal_id = d.animal_id AND s.intake_date = d.event_date
WHERE dataset = 'intakes'
UNION ALL
SELECT d.*, IF(
    EXISTS (FROM days WHERE dataset = 'intakes' AND animal_id = d.animal_id AND event_date <= d.event_date),
    'extra_outcome', 'no_earlier_intake'
)
FROM days d ANTI JOIN stays s ON s.animal_id = d.animal_id AND s.outcome_date = d.event_date
WHERE dataset = 'outcomes'
