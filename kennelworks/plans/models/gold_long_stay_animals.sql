SELECT * EXCLUDE (outcome_subtype) FROM ${animal_stays} WHERE length_of_stay >= 70
