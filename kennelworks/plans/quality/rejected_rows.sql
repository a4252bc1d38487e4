SELECT 'intakes' AS dataset, animal_id, reason, IF(reason = 'age', age_upon_intake, datetime) AS bad_value
FROM ${judged_intakes} WHERE reason IS NOT NULL
UNION ALL
SELECT 'outcomes', animal_id, reason,
    CASE reason WHEN 'age' THEN age_upon_outcome WHEN 'datetime' THEN datetime ELSE date_of_birth END
FROM ${judged_outcomes} WHERE reason IS NOT NULL
