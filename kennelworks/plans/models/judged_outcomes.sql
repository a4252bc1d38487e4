-- Every raw outcome with its derived columns, and the reason to reject it if there is one.
WITH times AS (SELECT * FROM ${readable_times} WHERE NOT has_fraction)
SELECT r.*, breed_cleaned, age_in_days, breed_standardized, stage AS age_group,
    event.instant, event.instant::DATE AS outcome_date, birth.instant::DATE AS born,
    CASE WHEN datetime IS NOT NULL AND event.instant IS NULL THEN 'datetime'
         WHEN date_of_birth IS NOT NULL AND birth.instant IS NULL THEN 'date_of_birth'
         WHEN status = 'unreadable' THEN 'age' END AS reason
FROM raw_outcomes r
LEFT JOIN ${breed_standardization} b ON b.breed = r.breed
LEFT JOIN ${age_text_to_days} ON age_text = age_upon_outcome
LEFT JOIN ${life_stages} ON kind = animal_type AND age_in_days BETWEEN from_days AND to_days
LEFT JOIN times event ON event.text = datetime
LEFT JOIN times birth ON birth.text = date_of_birth
