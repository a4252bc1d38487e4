WITH animals AS (FROM ${fixture_sample_export}),
records(check_name, animal_id, day) AS (
    SELECT 'intake_months', animal_id, datetime[1:10] FROM raw_intakes
    UNION ALL SELECT 'outcome_months', animal_id, datetime[1:10] FROM raw_outcomes
),
months AS (
    SELECT DISTINCT check_name, 12 * year(TRY_CAST(day AS DATE)) + month(TRY_CAST(day AS DATE)) AS number
    FROM records SEMI JOIN animals USING (animal_id)
    WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
),
measured(check_name, actual, expected) AS (
    SELECT 'size', count(*), 3000 FROM animals
    UNION ALL SELECT 'coverage', count(*), 0 FROM animals WHERE forced AND intake_rows = 0
    UNION ALL SELECT check_name, count(number), coalesce(max(number) - min(number) + 1, 0)
    FROM (VALUES ('intake_months'), ('outcome_months')) files(check_name) LEFT JOIN months USING (check_name)
    GROUP BY check_name
)
SELECT *, actual = expected AS passed FROM measured
