WITH items AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS sku_orders FROM $basket_skus)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders,
    a.sku_orders AS orders_a, b.sku_orders AS orders_b,
    pair_orders / orders_a AS attach_a, pair_orders / orders_b AS attach_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, orders_a, orders_b
HAVING count(*) >= 2
