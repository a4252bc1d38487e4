-- One row per value, null or not, of both raw tables.
SELECT 'intakes' AS dataset, * FROM raw_intakes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'outcomes', * FROM raw_outcomes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
