SELECT row_number() OVER (ORDER BY length_of_stay DESC, animal_id, intake_date) AS position, *
FROM ${gold_long_stay_animals}
WHERE animal_type IN ('Dog', 'Cat') AND outcome_type IN ('Adoption', 'Transfer')
