WITH filled(model, name, amount) AS (
    SELECT 'silver_intakes', *
    FROM (SELECT count(COLUMNS(*)) FROM ${silver_intakes}) UNPIVOT (amount FOR measure IN (COLUMNS(*)))
    UNION ALL SELECT 'silver_outcomes', *
    FROM (SELECT count(COLUMNS(*)) FROM ${silver_outcomes}) UNPIVOT (amount FOR measure IN (COLUMNS(*)))
),
sizes AS (
    SELECT model, count(dataset) AS "rows", 0::BIGINT AS duplicate_rows,
        count(*) FILTER (animal_type IN ('Dog', 'Cat') AND age_group IS NULL) AS dog_cat_without_age_group
    FROM (VALUES ('silver_intakes'), ('silver_outcomes')) models(model) LEFT JOIN ${cleaned_events} USING (model)
    GROUP BY model
)
SELECT * FROM sizes UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE model)))
UNION ALL SELECT model, 'non_null:' || name, amount FROM filled
