WITH counted AS (
    SELECT 'intakes' AS dataset, count(*) AS raw_rows, count(reason) AS rejected,
        count(DISTINCT r) FILTER (reason IS NULL) AS variants, (SELECT count(*) FROM ${silver_intakes}) AS clean_rows
    FROM ${judged_intakes} r
    UNION ALL
    SELECT 'outcomes', count(*), count(reason),
        count(DISTINCT r) FILTER (reason IS NULL), (SELECT count(*) FROM ${silver_outcomes})
    FROM ${judged_outcomes} r
)
SELECT dataset, raw_rows, rejected, raw_rows - rejected - variants AS exact_duplicates, variants - clean_rows AS merged,
    clean_rows, paired, clean_rows - paired AS unpaired
FROM counted, (SELECT count(*) AS paired FROM ${animal_stays})
