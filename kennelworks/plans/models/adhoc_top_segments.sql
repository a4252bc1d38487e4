SELECT * FROM ${gold_adoption_metrics} ORDER BY total_stays DESC, animal_type, breed_standardized LIMIT 20
