WITH stays AS (FROM ${animal_stays}),
calendar AS (
    SELECT animal_type,
        min(intake_date) + unnest(range(max(outcome_date) - min(intake_date) + 1))::INTEGER AS census_date
    FROM stays GROUP BY animal_type
)
SELECT c.*, count(*) FILTER (intake_date = census_date) AS admitted,
    count(*) FILTER (outcome_date = census_date) AS released,
    count(*) FILTER (outcome_date > census_date) AS in_care
FROM calendar c
LEFT JOIN stays s ON s.animal_type IS NOT DISTINCT FROM c.animal_type
    AND census_date BETWEEN intake_date AND outcome_date
GROUP BY ALL
