SELECT count(*) AS stays, quantile_cont(length_of_stay, 0.95) AS p95_days,
    count(*) FILTER (length_of_stay >= 70) AS stays_70_plus, avg((length_of_stay >= 70)::INTEGER) AS share_70_plus
FROM ${animal_stays}
