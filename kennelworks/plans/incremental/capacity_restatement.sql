WITH all_intakes AS (FROM ${all_intakes}), all_outcomes AS (FROM ${all_outcomes})
SELECT a.*, a.intakes - coalesce(b.intakes, 0) AS added_intakes, a.outcomes - coalesce(b.outcomes, 0) AS added_outcomes,
    CASE WHEN b.month IS NULL THEN 'new' WHEN a = b THEN 'unchanged' ELSE 'restated' END AS status
FROM ${gold_capacity_trends: raw_intakes -> all_intakes, raw_outcomes -> all_outcomes} a
LEFT JOIN ${gold_capacity_trends} b ON a.month = b.month
WHERE a.month IS NOT NULL
