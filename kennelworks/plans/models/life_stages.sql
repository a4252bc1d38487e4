-- The ages in days, from and to, that each life stage of a dog or cat covers.
SELECT kind, coalesce(later_stage, first_stage) AS stage, from_days, to_days
FROM (VALUES ('Dog', 'Puppy'), ('Cat', 'Kitten')) kinds(kind, first_stage),
    (VALUES (NULL, -2147483647, 364), ('Young', 365, 1094), ('Adult', 1095, 2919), ('Senior', 2920, 2147483647))
        stages(later_stage, from_days, to_days)
