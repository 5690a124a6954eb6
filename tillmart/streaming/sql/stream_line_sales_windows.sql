SELECT time_bucket(INTERVAL 6 HOUR, paid_ts) - to_hours(hours_back) AS window_start, product_line,
    count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS net_qty
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM $reported_lines)
WHERE is_effective AND ingest_ts BETWEEN paid_ts AND paid_ts + INTERVAL 24 HOUR
GROUP BY ALL
