WITH events AS (
    SELECT true AS arriving, animal_id, instant FROM ${judged_intakes} WHERE reason IS NULL
    UNION SELECT false, animal_id, instant FROM ${judged_outcomes} WHERE reason IS NULL
)
SELECT isodow(instant)::INTEGER AS weekday, IF(instant = instant::DATE, NULL, hour(instant))::INTEGER AS hour,
    count(*) FILTER (arriving) AS intakes, count(*) FILTER (NOT arriving) AS outcomes
FROM events
WHERE instant IS NOT NULL
GROUP BY ALL
