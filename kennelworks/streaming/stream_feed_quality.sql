WITH received AS (
    SELECT 'intakes' AS dataset, received_at, reason, animal_id, intake_type AS event_type, age_in_days, instant
    FROM ${judged_intakes: raw_intakes -> intake_feed}
    UNION ALL SELECT 'outcomes', received_at, reason, animal_id, outcome_type, age_in_days, instant
    FROM ${judged_outcomes: raw_outcomes -> outcome_feed}
),
types AS (
    SELECT DISTINCT dataset, event_type, unlisted
    FROM ${cleaned_events: raw_intakes -> intake_feed, raw_outcomes -> outcome_feed}
)
SELECT dataset, received_at::DATE AS received_date, count(*) AS records, count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND animal_id IS NULL) AS null_ids,
    count(*) FILTER (reason IS NULL AND unlisted) AS unlisted_types,
    count(*) FILTER (reason IS NULL AND age_in_days < 0) AS negative_ages,
    count(*) FILTER (reason IS NULL AND received_at > instant + INTERVAL 72 HOURS) AS late
FROM received LEFT JOIN types USING (dataset, event_type)
GROUP BY ALL
