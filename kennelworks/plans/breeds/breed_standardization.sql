WITH counted AS (
    SELECT breed, count(*) AS row_count, replace(breed, 'Black/Tan', 'Black-Tan') AS breed_cleaned,
        lower(breed) AS folded, IF(contains(lower(breed), 'mix'), ' Mix', '') AS ending
    FROM (SELECT breed FROM raw_intakes UNION ALL SELECT breed FROM raw_outcomes)
    GROUP BY breed
)
SELECT breed, row_count, breed_cleaned,
    coalesce(
        IF(contains(breed_cleaned, '/'), string_split(breed_cleaned, '/')[1] || ' Mix', NULL),
        IF(contains(folded, 'american pit bull terrier'), 'Pit Bull' || ending, NULL),
        IF(contains(folded, 'queensland heeler'), 'Australian Cattle Dog' || ending, NULL),
        IF(contains(folded, 'oriental sh mix'), 'Oriental Shorthair Mix', NULL),
        breed_cleaned
    ) AS breed_standardized
FROM counted
