WITH entries(table_name, id, content) AS (
    SELECT 'products', sku_id::VARCHAR, to_json(t) FROM products t
    UNION ALL SELECT 'members', member_id::VARCHAR, to_json(t) FROM members t
    UNION ALL SELECT 'birthday_history', member_id::VARCHAR, to_json(t) FROM birthday_history t
    UNION ALL SELECT 'stores', store_id::VARCHAR, to_json(t) FROM stores t
    UNION ALL SELECT 'city_maturity', city::VARCHAR, to_json(t) FROM city_maturity t
    UNION ALL SELECT 'city_tiers', city::VARCHAR, to_json(t) FROM city_tiers t
    UNION ALL SELECT 'assortment', sku_id::VARCHAR, to_json(t) FROM assortment t
), ids AS (
    SELECT table_name, id, count(*) AS copies, count(DISTINCT content) AS variants FROM entries GROUP BY ALL
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies - variants), 0)::BIGINT AS surplus_rows,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
    count(id) AS distinct_keys,
    count(id) FILTER (copies > 1) AS repeated_keys,
    count(id) FILTER (variants > 1) AS conflicting_keys,
    coalesce(max(copies) FILTER (id IS NOT NULL), 0) AS max_rows_per_key
FROM unnest(['products', 'members', 'birthday_history', 'stores', 'city_maturity', 'city_tiers', 'assortment'])
    AS lookups(table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
