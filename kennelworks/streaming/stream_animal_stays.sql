SELECT * FROM ${animal_stays: raw_intakes -> intake_feed, raw_outcomes -> outcome_feed}
