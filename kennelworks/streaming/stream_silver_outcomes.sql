SELECT * FROM ${silver_outcomes: raw_outcomes -> outcome_feed}
