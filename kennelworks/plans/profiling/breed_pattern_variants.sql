SELECT pattern, breed, count(breed) AS row_count
FROM unnest([
    'pit bull', 'pitbull', 'labrador', '^lab ', 'chihuahua', 'dachshund', 'german shepherd', 'husky',
    'australian cattle', 'staffordshire', 'domestic shorthair', 'domestic short hair', 'domestic longhair',
    'domestic long hair', 'domestic medium hair', 'domestic mediumhair', ' sh ', 'oriental'
]) patterns(pattern)
LEFT JOIN (
    SELECT breed, translate(breed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM raw_intakes
) ON IF(pattern[1] = '^', starts_with(folded, pattern[2:]), contains(folded, pattern))
GROUP BY ALL
