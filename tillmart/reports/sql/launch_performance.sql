WITH l AS (SELECT *, (txn_date - launch_date) // 7 + 1 AS week FROM $labelled_lines WHERE txn_date >= launch_date)
SELECT w.sku_id, w.week::INTEGER AS launch_week,
    coalesce(sum(qty) FILTER (l.week = w.week), 0)::BIGINT AS net_qty,
    coalesce(sum(qty), 0)::BIGINT AS cumulative_qty,
    count(DISTINCT member_id) FILTER (is_effective) AS cumulative_buyers,
    count(DISTINCT member_id) FILTER (is_effective AND cohort_at_launch = 'new_member') AS cumulative_new_buyers
FROM (SELECT DISTINCT sku_id, week FROM l) w JOIN l ON l.sku_id = w.sku_id AND l.week <= w.week
GROUP BY ALL
