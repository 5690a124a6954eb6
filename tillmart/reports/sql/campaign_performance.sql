WITH totals AS (
    SELECT campaign, year(last_day)::INTEGER AS campaign_year, (last_day - first_day + 1)::INTEGER AS window_days,
        sum(net)::DECIMAL(28, 2) AS net_amount, coalesce(sum(qty), 0)::BIGINT AS net_qty,
        count(DISTINCT order_id) FILTER (is_effective) AS orders,
        count(DISTINCT member_id) FILTER (is_effective) AS buyers
    FROM $reported_lines JOIN $campaign_windows ON txn_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT own.*,
    (own.net_amount / own.window_days) / nullif(earlier.net_amount / earlier.window_days, 0) AS daily_ratio
FROM totals own
LEFT JOIN totals earlier ON earlier.campaign = own.campaign AND earlier.campaign_year = own.campaign_year - 1
