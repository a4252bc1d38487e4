WITH months AS (
    SELECT animal_type, date_trunc('month', outcome_date)::DATE AS month,
        count(*) FILTER (outcome_type IN ('Adoption', 'Transfer', 'Return to Owner', 'Rto-Adopt', 'Relocate'))
            AS live_outcomes,
        count(*) FILTER (outcome_type IN ('Euthanasia', 'Died', 'Missing')) AS losses
    FROM ${silver_outcomes}
    WHERE animal_type IN ('Dog', 'Cat') AND outcome_date IS NOT NULL
    GROUP BY ALL
    HAVING live_outcomes + losses > 0
)
SELECT *, live_outcomes / (live_outcomes + losses) AS monthly_rate, (
    SELECT sum(live_outcomes) / sum(live_outcomes + losses) FROM months
    WHERE animal_type = m.animal_type AND date_diff('month', month, m.month) BETWEEN 0 AND 11
) AS trailing_year_rate
FROM months m
