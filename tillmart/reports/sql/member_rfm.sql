SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT member_id, (DATE '2025-09-01' - max(txn_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders, sum(net)::DECIMAL(28, 2) AS net_amount
    FROM $member_lines WHERE txn_date < DATE '2025-09-01' GROUP BY member_id
)
