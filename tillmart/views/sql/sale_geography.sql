SELECT order_id, sku_id, store_id, city, province, city_tier, coalesce(maturity, 'not specified') AS city_maturity
FROM $reported_lines LEFT JOIN $store_places USING (store_id)
