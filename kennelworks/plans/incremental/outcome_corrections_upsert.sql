WITH winners AS (
    SELECT DISTINCT ON (animal_id, datetime) * FROM outcome_feed
    WHERE animal_id IS NOT NULL AND datetime IS NOT NULL
    ORDER BY received_at DESC, record_id DESC
)
SELECT *, NULL::BIGINT AS record_id, 'kept' AS change_type
FROM raw_outcomes ANTI JOIN winners USING (animal_id, datetime)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), IF(
    EXISTS (FROM raw_outcomes WHERE animal_id = w.animal_id AND datetime = w.datetime), 'updated', 'inserted'
) AS change_type
FROM winners w
