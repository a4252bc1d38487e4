SELECT breed, 'intakes' AS only_in, count(*) AS row_count
FROM raw_intakes ANTI JOIN raw_outcomes USING (breed) WHERE breed IS NOT NULL GROUP BY breed
UNION ALL SELECT breed, 'outcomes', count(*)
FROM raw_outcomes ANTI JOIN raw_intakes USING (breed) WHERE breed IS NOT NULL GROUP BY breed
