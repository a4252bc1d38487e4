WITH events AS (FROM ${cleaned_events} WHERE month IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM events),
counts AS (
    SELECT t.animal_type, c.month,
        count(*) FILTER (dataset = 'intakes') AS intakes, count(*) FILTER (dataset = 'outcomes') AS outcomes
    FROM (SELECT DISTINCT animal_type FROM events) t JOIN calendar c ON true
    LEFT JOIN events e ON e.animal_type IS NOT DISTINCT FROM t.animal_type AND e.month = c.month
    GROUP BY ALL
)
SELECT *, intakes - outcomes AS net_flow, (sum(net_flow) OVER in_order)::BIGINT AS cumulative_net_change,
    IF(row_number() OVER in_order > 2, avg(intakes) OVER (in_order ROWS 2 PRECEDING), NULL) AS intakes_3m_mean,
    lag(intakes, 12) OVER in_order AS intakes_year_before
FROM counts
WINDOW in_order AS (PARTITION BY animal_type ORDER BY month)
