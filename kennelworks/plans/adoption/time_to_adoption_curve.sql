WITH subjects AS (
    SELECT animal_type, length_of_stay AS days, outcome_type = 'Adoption' AS is_adoption FROM ${animal_stays}
    UNION ALL
    SELECT animal_type, (SELECT max(event_date) FROM ${cleaned_events} WHERE animal_id IS NOT NULL) - intake_date, false
    FROM ${open_visits}
),
steps AS (
    SELECT animal_type, days,
        (SELECT count(*) FROM subjects WHERE animal_type = s.animal_type AND days >= s.days) AS at_risk,
        count(*) AS adopted
    FROM subjects s WHERE is_adoption AND animal_type IN ('Dog', 'Cat') GROUP BY animal_type, days
)
SELECT *, product(1 - adopted / at_risk) OVER (PARTITION BY animal_type ORDER BY days) AS still_waiting FROM steps
