WITH records AS (FROM raw_intakes UNION ALL BY NAME FROM intake_feed)
SELECT * EXCLUDE (datetime, datetime2, instant, reason, record_id, received_at),
    IF(count(received_at) = count(*), date_trunc('month', min(received_at))::DATE, NULL) AS load_month
FROM ${judged_intakes: raw_intakes -> records}
WHERE reason IS NULL
GROUP BY ALL
