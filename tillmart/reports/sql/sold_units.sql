-- The valid, reported sales, without returns, that name their store, SKU and day.
SELECT store_id, sku_id, txn_date, date_trunc('month', txn_date)::DATE AS sale_month, qty
FROM $reported_lines
WHERE is_effective AND qty > 0 AND store_id IS NOT NULL AND sku_id IS NOT NULL AND txn_date IS NOT NULL
