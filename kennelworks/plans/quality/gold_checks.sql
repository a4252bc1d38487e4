WITH adoption AS (
    SELECT count(*) FILTER (total_stays < 10) AS total_stays_min,
        count(*) FILTER (adoption_rate NOT BETWEEN 0 AND 1) AS adoption_rate_range
    FROM ${gold_adoption_metrics}
),
trends AS (FROM ${gold_capacity_trends}),
capacity AS (
    SELECT
        count(*) - count(month) AS month_not_null,
        count(*) - count(intakes) AS intakes_not_null,
        count(*) - count(outcomes) AS outcomes_not_null,
        count(*) - count(net_flow) AS net_flow_not_null,
        count(*) - count(cumulative_net_change) AS cumulative_net_change_not_null,
        count(*) FILTER (intakes < 0) AS intakes_min,
        count(*) FILTER (outcomes < 0) AS outcomes_min,
        (SELECT count(*) FROM (SELECT 1 FROM trends GROUP BY month HAVING count(month) > 1)) AS month_unique,
        coalesce(count(*) - 1 <> date_sub('month', min(month), max(month)), false)::BIGINT AS no_month_gaps
    FROM trends
),
measured(model, test_name, failures) AS (
    SELECT 'gold_adoption_metrics', * FROM adoption UNPIVOT (failures FOR test_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gold_capacity_trends', * FROM capacity UNPIVOT (failures FOR test_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gold_long_stay_animals', 'length_of_stay_min', count(*)
    FROM ${gold_long_stay_animals} WHERE length_of_stay < 70
)
SELECT *, failures = 0 AS passed FROM measured
