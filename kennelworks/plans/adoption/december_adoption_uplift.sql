WITH months AS (
    SELECT month, count(*) AS outcomes, count(*) FILTER (event_type = 'Adoption') AS adoptions
    FROM ${cleaned_events} WHERE dataset = 'outcomes' GROUP BY month
)
SELECT year(d.month)::INTEGER AS year, n.adoptions AS november, d.adoptions AS december, j.adoptions AS january,
    100 * (december / nullif((november + january) / 2, 0) - 1) AS uplift_percent,
    december / d.outcomes AS december_share, (november + january) / (n.outcomes + j.outcomes) AS neighbour_share
FROM months d
JOIN months n ON n.month = d.month - INTERVAL 1 MONTH
JOIN months j ON j.month = d.month + INTERVAL 1 MONTH
WHERE month(d.month) = 12
