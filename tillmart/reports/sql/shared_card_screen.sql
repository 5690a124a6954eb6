WITH l AS (FROM $member_lines WHERE store_id IS NOT NULL AND paid_ts IS NOT NULL),
days AS (
    SELECT member_id, count(DISTINCT store_id) AS day_stores, count(DISTINCT order_id) AS day_orders
    FROM l GROUP BY member_id, paid_ts::DATE
), totals AS (SELECT member_id, count(DISTINCT order_id) AS orders FROM l GROUP BY member_id)
SELECT member_id, count(*) AS active_days, count(*) FILTER (day_stores > 1) AS multi_store_days,
    max(day_stores) AS max_daily_stores, max(day_orders) AS max_daily_orders, orders,
    orders / (SELECT count(DISTINCT order_id) FROM l) AS order_share
FROM days JOIN totals USING (member_id)
GROUP BY member_id, orders
HAVING max(day_stores) > 1
