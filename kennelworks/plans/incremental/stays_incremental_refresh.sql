WITH all_intakes AS (FROM ${all_intakes}), all_outcomes AS (FROM ${all_outcomes}),
earlier AS (FROM ${animal_stays}),
revised AS (FROM ${animal_stays: raw_intakes -> all_intakes, raw_outcomes -> all_outcomes})
SELECT 'inserted' AS change_type, * FROM revised ANTI JOIN earlier USING (animal_id, intake_date)
UNION ALL SELECT 'deleted', * FROM earlier ANTI JOIN revised USING (animal_id, intake_date)
UNION ALL SELECT 'updated', * FROM (FROM revised EXCEPT FROM earlier) SEMI JOIN earlier USING (animal_id, intake_date)
