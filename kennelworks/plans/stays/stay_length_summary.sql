SELECT subset, count(days) AS stays, avg(days) AS mean_days, stddev_samp(days) AS std_days, min(days) AS min_days,
    quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.75) AS p75,
    max(days) AS max_days
FROM (VALUES ('all'), ('negative')) subsets(subset)
LEFT JOIN (SELECT length_of_stay AS days FROM ${animal_stays}) ON subset = 'all' OR days < 0
GROUP BY subset
