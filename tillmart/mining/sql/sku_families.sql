WITH RECURSIVE links AS (
    SELECT unnest([sku_a, sku_b]) AS sku_id, unnest([sku_b, sku_a]) AS partner
    FROM $sku_pair_affinity WHERE 50 * pair_orders >= orders_a + orders_b - pair_orders
), reach(sku_id, origin) AS (
    SELECT DISTINCT sku_id, sku_id FROM $basket_skus
    UNION SELECT partner, origin FROM reach JOIN links USING (sku_id) WHERE origin < partner
), families AS (SELECT sku_id, min(origin) AS family_id FROM reach GROUP BY sku_id)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size,
    (SELECT count(*) FROM links WHERE links.sku_id = families.sku_id) AS links
FROM families
