SELECT sku_id, cal_year,
    count(DISTINCT member_id) AS buyers,
    count(DISTINCT member_id) FILTER (purchase_type_lifetime = 'lifetime_initial') AS first_time_buyers,
    count(DISTINCT member_id) FILTER (prior_year_same_line = 'Y') AS same_line_buyers,
    count(DISTINCT member_id) FILTER (prior_year_core_line = 'Y') AS core_line_buyers,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (basket_other_sku = 'N') AS solo_orders,
    count(DISTINCT order_id) FILTER (basket_other_line = 'Y') AS cross_line_orders
FROM $lines_in_context
WHERE is_effective AND sku_id IS NOT NULL AND cal_year IS NOT NULL
GROUP BY ALL
