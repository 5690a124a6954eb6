WITH tiers AS (
    SELECT DISTINCT store_id, city_tier FROM stores JOIN city_tiers USING (city) WHERE city_tier IS NOT NULL
), totals AS (
    SELECT cal_year, city_tier, sku_id, sum(net)::DECIMAL(28, 2) AS net_amount
    FROM $reported_lines LEFT JOIN tiers USING (store_id)
    WHERE sku_id IS NOT NULL AND cal_year IS NOT NULL
    GROUP BY ALL
)
SELECT cal_year, city_tier,
    (row_number() OVER (PARTITION BY cal_year, city_tier ORDER BY net_amount DESC, sku_id))::INTEGER AS sales_rank,
    sku_id, sku_name, net_amount
FROM totals LEFT JOIN products USING (sku_id)
QUALIFY sales_rank <= 10
