-- Every time text of the raw tables that is a real date and time, and whether it has a fraction.
SELECT text, TRY_CAST(text AS TIMESTAMP) AS instant, contains(text, '.') AS has_fraction
FROM (
    SELECT datetime FROM raw_intakes
    UNION SELECT datetime FROM raw_outcomes
    UNION SELECT date_of_birth FROM raw_outcomes
) t(text)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?')
    AND text[1:4] <> '0000' AND text[12:13] < '24' AND text[15:16] < '60' AND text[18:19] < '60'
    AND instant IS NOT NULL
