WITH visits AS (SELECT DISTINCT member_id, txn_date FROM $member_lines WHERE txn_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS report_date FROM visits),
idle AS (
    SELECT report_date, member_id, min(report_date - txn_date) AS days_idle
    FROM days JOIN visits ON txn_date <= report_date GROUP BY ALL
)
SELECT report_date, count(*) FILTER (days_idle < 30) AS active_30d, count(*) FILTER (days_idle < 90) AS active_90d,
    count(*) FILTER (days_idle < 365) AS active_365d, count(*) FILTER (days_idle >= 365) AS lapsed
FROM idle
GROUP BY report_date
