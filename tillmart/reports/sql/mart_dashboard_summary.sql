SELECT cal_year, city_maturity, shopper_segment, purchase_type_ytd,
    coalesce(sum(abs(list_amount) * sign(qty)), 0)::DECIMAL(28, 2) AS net_amount,
    coalesce(sum(qty), 0)::BIGINT AS net_qty,
    count(DISTINCT order_id) FILTER (is_effective) AS orders,
    count(DISTINCT member_id) FILTER (is_effective) AS buyers,
    net_amount::DOUBLE / nullif(orders, 0) AS amount_per_order,
    net_qty / nullif(orders, 0) AS units_per_order
FROM $sales_mart
GROUP BY cal_year, city_maturity, shopper_segment, purchase_type_ytd
