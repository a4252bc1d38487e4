WITH all_intakes AS (FROM ${all_intakes}), all_outcomes AS (FROM ${all_outcomes})
SELECT * FROM ${gold_adoption_metrics: raw_intakes -> all_intakes, raw_outcomes -> all_outcomes}
