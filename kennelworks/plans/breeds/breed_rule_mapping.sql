WITH breeds AS (SELECT animal_type, breed, count(*) AS row_count FROM raw_intakes GROUP BY ALL),
winners AS (
    SELECT DISTINCT ON (b.animal_type, breed) b.animal_type, breed, rule_id, canonical
    FROM breeds b, breed_rules r
    WHERE breed IS NOT NULL AND (r.animal_type IS NULL OR r.animal_type = b.animal_type)
        AND len([needle FOR needle IN needles IF NOT contains(lower(breed), lower(needle))]) = 0
    ORDER BY priority, rule_id
)
SELECT b.*, rule_id, coalesce(canonical, b.breed) AS breed_mapped
FROM breeds b LEFT JOIN winners w ON w.breed = b.breed AND w.animal_type IS NOT DISTINCT FROM b.animal_type
