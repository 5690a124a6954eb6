SELECT order_id, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS net_qty,
    coalesce(min(qty) < 0, false) AS has_return,
    count(DISTINCT sku_id) FILTER (is_effective) AS skus,
    count(DISTINCT product_line) FILTER (is_effective) AS product_lines,
    max(ingest_ts) AS last_ingest_ts
FROM order_lines
WHERE is_list_sale = 1
GROUP BY order_id
