WITH forced AS (
    SELECT DISTINCT animal_id FROM raw_intakes WHERE animal_id IS NOT NULL AND contains(breed, 'Black/Tan')
),
candidates AS (SELECT animal_id FROM raw_intakes WHERE animal_id IS NOT NULL AND breed IS NOT NULL EXCEPT FROM forced),
chosen AS (
    SELECT animal_id, true AS forced FROM forced
    UNION ALL
    SELECT animal_id, false FROM candidates
    QUALIFY row_number() OVER (ORDER BY md5(animal_id || '42'), animal_id) <= 3000 - (SELECT count(*) FROM forced)
)
SELECT *,
    (SELECT count(*) FROM raw_intakes WHERE animal_id = chosen.animal_id) AS intake_rows,
    (SELECT count(*) FROM raw_outcomes WHERE animal_id = chosen.animal_id) AS outcome_rows
FROM chosen
