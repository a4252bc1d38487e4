SELECT filter_name, choice, (row_number() OVER (PARTITION BY filter_name ORDER BY choice))::INTEGER AS position
FROM ${gold_long_stay_animals} UNPIVOT (choice FOR filter_name IN (animal_type, outcome_type))
GROUP BY filter_name, choice
