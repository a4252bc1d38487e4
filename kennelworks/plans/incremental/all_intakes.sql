-- The raw intakes with every record of their feed appended.
FROM raw_intakes UNION ALL BY NAME SELECT * EXCLUDE (record_id, received_at) FROM intake_feed
