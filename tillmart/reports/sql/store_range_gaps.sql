WITH recent AS (
    FROM $sold_units
    JOIN (SELECT DISTINCT store_id, city_tier FROM stores JOIN city_tiers USING (city)) USING (store_id)
    WHERE city_tier IS NOT NULL AND DATE '2025-09-01' - txn_date BETWEEN 1 AND 91
), best_sellers AS (
    SELECT city_tier, sku_id, sum(qty) / sum(sum(qty)) OVER (PARTITION BY city_tier) AS tier_share,
        row_number() OVER (PARTITION BY city_tier ORDER BY sum(qty) DESC, sku_id)::INT AS tier_rank
    FROM recent GROUP BY city_tier, sku_id QUALIFY tier_rank <= 50
)
SELECT city_tier, store_id, sku_id, tier_rank, coalesce(product_status, 'NOT FOUND') AS product_status,
    store_units::DOUBLE * tier_share AS expected_units
FROM (SELECT city_tier, store_id, sum(qty) AS store_units FROM recent GROUP BY ALL) store
JOIN best_sellers best USING (city_tier)
LEFT JOIN assortment USING (sku_id)
WHERE NOT EXISTS (FROM recent WHERE recent.store_id = store.store_id AND recent.sku_id = best.sku_id)
