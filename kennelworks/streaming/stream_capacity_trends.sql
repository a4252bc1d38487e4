SELECT * FROM ${gold_capacity_trends: raw_intakes -> intake_feed, raw_outcomes -> outcome_feed} WHERE month IS NOT NULL
