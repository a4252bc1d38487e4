SELECT s.animal_type, s.age_group, count(*) AS adoptions, count(came_back) AS returned,
    count(*) FILTER (came_back - outcome_date <= 30) AS returned_within_30, returned / adoptions AS return_rate,
    avg(came_back - outcome_date) AS mean_days_to_return
FROM ${animal_stays} s
ASOF LEFT JOIN (
    SELECT DISTINCT animal_id, intake_date AS came_back FROM ${silver_intakes} WHERE came_back IS NOT NULL
) i
    ON i.animal_id = s.animal_id AND outcome_date < came_back
WHERE outcome_type = 'Adoption'
GROUP BY s.animal_type, s.age_group
