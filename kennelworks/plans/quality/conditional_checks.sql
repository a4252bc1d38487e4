WITH intakes AS (FROM ${silver_intakes}),
measured(model, test_name, rows_tested, failures) AS (
    SELECT 'silver_intakes', 'known_stage', count(*),
        count(*) FILTER (age_group NOT IN (SELECT stage FROM ${life_stages}))
    FROM intakes WHERE age_group IS NOT NULL
    UNION ALL SELECT 'silver_intakes', 'pet_stage', count(*), count(*) - count(age_group)
    FROM intakes WHERE animal_type IN ('Dog', 'Cat')
    UNION ALL SELECT 'silver_intakes', 'one_per_day', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (
        SELECT count(*) AS n FROM intakes WHERE intake_type <> 'Wildlife' AND intake_condition <> 'Feral'
        GROUP BY animal_id, intake_date
    )
    UNION ALL SELECT 'silver_outcomes', 'born_age', count(*), count(*) FILTER (age_in_days < 0)
    FROM ${silver_outcomes} WHERE date_of_birth <= outcome_date
    UNION ALL SELECT 'animal_stays', 'explained_outcome', count(*), count(*) - count(outcome_subtype)
    FROM ${animal_stays} WHERE outcome_type = 'Euthanasia' OR length_of_stay >= 70
)
SELECT *, failures = 0 AS passed FROM measured
