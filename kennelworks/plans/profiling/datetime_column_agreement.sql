SELECT count(*) AS row_count, count(*) - count(*) FILTER (datetime = datetime2) AS differing_rows,
    differing_rows = 0 AS all_equal
FROM raw_intakes
