WITH counts AS (
    SELECT count(*) FILTER (dataset = 'intakes') AS intakes, count(*) FILTER (dataset = 'outcomes') AS outcomes
    FROM ${cleaned_events} WHERE animal_id IS NOT NULL GROUP BY animal_id
)
SELECT intakes - outcomes AS difference, count(*) AS animals,
    100 * count(*) / (SELECT count(*) FROM counts) AS animal_percent,
    count(*) FILTER (intakes = 1 AND outcomes = 1) AS single_visit_animals,
    (SELECT 100 * avg((intakes <> outcomes)::INTEGER) FROM counts) AS mismatched_percent
FROM counts
GROUP BY difference
