WITH all_intakes AS (FROM ${all_intakes}), all_outcomes AS (FROM ${all_outcomes}),
receipts AS (SELECT received_at FROM intake_feed UNION ALL SELECT received_at FROM outcome_feed)
SELECT animal_id, intake_date, intake_date + 70 AS alert_date, (today - intake_date)::INTEGER AS days_in_care
FROM ${open_visits: raw_intakes -> all_intakes, raw_outcomes -> all_outcomes},
    (SELECT max(received_at)::DATE AS today FROM receipts)
WHERE days_in_care >= 70
