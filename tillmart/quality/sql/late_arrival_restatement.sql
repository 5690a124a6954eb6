SELECT distributor, date_trunc('month', txn_date)::DATE AS sale_month,
    count(*) AS line_count,
    count(*) FILTER (ingest_ts::DATE > last_day(txn_date)) AS late_lines,
    sum(if(ingest_ts::DATE > last_day(txn_date), 0, net))::DECIMAL(28, 2) AS amount_at_close,
    sum(net)::DECIMAL(28, 2) AS final_amount,
    max(ingest_ts::DATE - txn_date)::INTEGER AS max_delay_days
FROM $reported_lines
WHERE txn_date IS NOT NULL
GROUP BY ALL
