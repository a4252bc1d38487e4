SELECT dataset, column_name, value, count(*) AS row_count,
    row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value) AS position
FROM ${raw_cells}
WHERE value IS NOT NULL AND column_name IN ('breed', 'intake_type', 'outcome_type', 'outcome_subtype', 'animal_type')
GROUP BY dataset, column_name, value
