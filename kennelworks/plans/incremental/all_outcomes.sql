-- The raw outcomes with every record of their feed appended.
FROM raw_outcomes UNION ALL BY NAME SELECT * EXCLUDE (record_id, received_at) FROM outcome_feed
