WITH l AS $reported_lines,
places AS (SELECT store_id, province, city FROM (SELECT DISTINCT store_id FROM l) LEFT JOIN stores USING (store_id)),
areas AS (
    SELECT store_id AS selling_store, 'store' AS geo_level, province, city, store_id FROM places
    UNION SELECT store_id, 'city', province, city, NULL FROM places
    UNION SELECT store_id, 'province', province, NULL, NULL FROM places
    UNION SELECT store_id, 'total', NULL, NULL, NULL FROM places
)
SELECT geo_level, province, city, areas.store_id,
    sum(net)::DECIMAL(28, 2) AS net_amount,
    sum(if(member_id IS NULL, 0, net))::DECIMAL(28, 2) AS member_amount,
    count(DISTINCT order_id) FILTER (is_effective) AS orders,
    count(DISTINCT member_id) FILTER (is_effective) AS buyers
FROM l JOIN areas ON selling_store IS NOT DISTINCT FROM l.store_id
GROUP BY ALL
