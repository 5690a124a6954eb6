WITH l AS $reported_lines, misses AS (
    SELECT 'members' AS table_name, member_id AS missing_id, * FROM l ANTI JOIN members USING (member_id)
    UNION ALL SELECT 'products', sku_id, * FROM l ANTI JOIN products USING (sku_id)
    UNION ALL SELECT 'assortment', sku_id, * FROM l ANTI JOIN assortment USING (sku_id)
    UNION ALL SELECT 'stores', store_id, * FROM l ANTI JOIN stores USING (store_id)
)
SELECT table_name, missing_id, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    coalesce(sum(list_amount), 0)::DECIMAL(28, 2) AS list_amount,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM misses
WHERE missing_id IS NOT NULL
GROUP BY table_name, missing_id
