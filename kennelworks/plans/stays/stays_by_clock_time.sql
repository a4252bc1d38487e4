WITH arrivals AS (
    SELECT DISTINCT animal_id, instant AS intake_time FROM ${judged_intakes}
    WHERE reason IS NULL AND instant IS NOT NULL
),
exits AS (
    SELECT animal_id, instant AS outcome_time, min(outcome_type) AS outcome_type
    FROM ${judged_outcomes} WHERE reason IS NULL AND instant IS NOT NULL GROUP BY ALL
)
SELECT a.animal_id, a.intake_time, outcome_time, outcome_type,
    (epoch_us(outcome_time) - epoch_us(a.intake_time)) / 3600e6 AS hours
FROM arrivals a
ASOF JOIN exits e ON e.animal_id = a.animal_id AND a.intake_time <= e.outcome_time
ASOF JOIN arrivals latest ON latest.animal_id = e.animal_id AND e.outcome_time >= latest.intake_time
WHERE latest.intake_time = a.intake_time
