SELECT intake_date - days_in::INTEGER AS window_start, window_start + 6 AS window_end, animal_type,
    count(DISTINCT (animal_id, instant)) AS intakes
FROM ${judged_intakes: raw_intakes -> intake_feed}, range(7) t(days_in)
WHERE reason IS NULL AND animal_id IS NOT NULL AND received_at <= instant + INTERVAL 72 HOURS
GROUP BY ALL
