SELECT cal_year, grouping(catalog_line, price_band, audience)::INTEGER AS rolled_up, catalog_line, price_band, audience,
    sum(net)::DECIMAL(28, 2) AS net_amount, coalesce(sum(qty), 0)::BIGINT AS net_qty,
    count(DISTINCT order_id) FILTER (is_effective) AS orders,
    count(DISTINCT member_id) FILTER (is_effective) AS buyers,
    count(DISTINCT sku_id) FILTER (is_effective) AS skus
FROM $labelled_lines
GROUP BY cal_year, CUBE (catalog_line, price_band, audience)
