WITH texts AS (
    SELECT age_text, count(*) AS row_count, string_split(age_text, ' ') AS words
    FROM (SELECT age_upon_intake FROM raw_intakes UNION ALL SELECT age_upon_outcome FROM raw_outcomes) t(age_text)
    GROUP BY age_text
),
units(unit, days) AS (VALUES ('year', 365), ('month', 30), ('week', 7), ('day', 1))
SELECT
    age_text,
    row_count,
    CASE WHEN days IS NULL THEN 'no_unit'
         WHEN regexp_full_match(words[1], '[+-]?[0-9]{1,6}') THEN 'parsed'
         ELSE 'unreadable' END AS status,
    IF(status = 'parsed', TRY_CAST(words[1] AS INTEGER) * days, NULL) AS age_in_days
FROM texts LEFT JOIN units ON regexp_replace(lower(words[2]), 's$', '') = unit
