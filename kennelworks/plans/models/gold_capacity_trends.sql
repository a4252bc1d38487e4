WITH months AS (
    SELECT month, count(*) FILTER (dataset = 'intakes') AS intakes, count(*) FILTER (dataset = 'outcomes') AS outcomes,
        intakes - outcomes AS net_flow
    FROM ${cleaned_events}
    GROUP BY month, IF(month IS NULL, dataset, NULL)
)
SELECT *, (SELECT sum(net_flow) FROM months WHERE month <= m.month OR m.month IS NULL)::BIGINT AS cumulative_net_change
FROM months m
