-- Lengths and edges are counted in fortieths of a day, in which all edges are whole.
WITH lengths AS (
    SELECT 40 * length_of_stay AS value FROM ${gold_long_stay_animals}
    WHERE animal_type IS NOT NULL AND outcome_type IS NOT NULL
),
bounds AS (
    SELECT coalesce(min(value) - IF(min(value) = max(value), 20, 0), 0) AS low,
        coalesce(max(value) + IF(min(value) = max(value), 20, 0), 40) AS high
    FROM lengths
),
bins AS (
    SELECT i::INTEGER AS bin_index, low + (high - low) // 20 * i AS begins, low + (high - low) // 20 * (i + 1) AS ends
    FROM bounds, range(20) t(i)
)
SELECT bin_index, begins / 40 AS lower_edge, ends / 40 AS upper_edge, round_even(begins / 40, 0)::INTEGER AS stay_days,
    (SELECT count(*) FROM lengths WHERE value >= begins AND (value < ends OR bin_index = 19)) AS animals
FROM bins
