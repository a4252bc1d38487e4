-- Every raw intake with its derived columns, and the reason to reject it if there is one.
SELECT r.*, breed_cleaned, age_in_days, breed_standardized, stage AS age_group,
    instant, instant::DATE AS intake_date,
    CASE WHEN datetime IS NOT NULL AND instant IS NULL THEN 'datetime'
         WHEN status = 'unreadable' THEN 'age' END AS reason
FROM raw_intakes r
LEFT JOIN ${breed_standardization} b ON b.breed = r.breed
LEFT JOIN ${age_text_to_days} ON age_text = age_upon_intake
LEFT JOIN ${life_stages} ON kind = animal_type AND age_in_days BETWEEN from_days AND to_days
LEFT JOIN (SELECT * FROM ${readable_times} WHERE has_fraction) ON text = datetime
