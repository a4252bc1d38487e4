WITH sizes(model, row_count) AS (
    SELECT 'silver_intakes', count(*) FROM ${silver_intakes}
    UNION ALL SELECT 'silver_outcomes', count(*) FROM ${silver_outcomes}
    UNION ALL SELECT 'animal_stays', count(*) FROM ${animal_stays}
    UNION ALL SELECT 'gold_adoption_metrics', count(*) FROM ${gold_adoption_metrics}
    UNION ALL SELECT 'gold_long_stay_animals', count(*) FROM ${gold_long_stay_animals}
    UNION ALL SELECT 'gold_capacity_trends', count(*) FROM ${gold_capacity_trends}
),
results AS (FROM ${silver_checks} UNION ALL FROM ${stay_checks} UNION ALL FROM ${gold_checks})
SELECT model, row_count, count(*)::INTEGER AS tests_run, (count(*) FILTER (failures > 0))::INTEGER AS tests_failed
FROM sizes JOIN results USING (model)
GROUP BY ALL
