WITH sold AS $sold_units,
sellers AS (SELECT sale_month, store_id, sku_id, sum(qty) AS own_units FROM sold GROUP BY ALL),
sizes AS (SELECT sale_month, store_id, sum(qty) AS store_units FROM sold GROUP BY ALL),
whole AS (SELECT sale_month, count(*) AS all_stores, sum(store_units) AS all_units FROM sizes GROUP BY ALL)
SELECT sale_month, sku_id, count(*) AS stores, sum(own_units)::BIGINT AS units,
    count(*) / any_value(all_stores) AS store_share,
    sum(store_units) / any_value(all_units) AS weighted_share,
    sum(own_units) / sum(store_units) AS rate_of_sale
FROM sellers JOIN sizes USING (sale_month, store_id) JOIN whole USING (sale_month)
GROUP BY sale_month, sku_id
