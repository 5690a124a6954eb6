WITH items AS $basket_skus,
sizes AS (SELECT count(DISTINCT order_id) AS baskets, greatest(3, baskets / 10000) AS needed FROM items),
twos AS (
    SELECT order_id, [a.sku_id, b.sku_id] AS sku_ids FROM items a JOIN items b USING (order_id)
    WHERE b.sku_id > a.sku_id
    QUALIFY count(*) OVER (PARTITION BY a.sku_id, b.sku_id) >= (SELECT needed FROM sizes)
), threes AS (
    SELECT order_id, s.sku_ids || [sku_id] AS sku_ids FROM twos s JOIN items USING (order_id)
    WHERE sku_id > s.sku_ids[2]
    QUALIFY count(*) OVER (PARTITION BY s.sku_ids, sku_id) >= (SELECT needed FROM sizes)
), fours AS (
    SELECT order_id, s.sku_ids || [sku_id] AS sku_ids FROM threes s JOIN items USING (order_id)
    WHERE sku_id > s.sku_ids[3]
    QUALIFY count(*) OVER (PARTITION BY s.sku_ids, sku_id) >= (SELECT needed FROM sizes)
)
SELECT sku_ids, len(sku_ids)::INTEGER AS set_size, count(*) AS orders,
    count(*) / (SELECT baskets FROM sizes) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY sku_ids
