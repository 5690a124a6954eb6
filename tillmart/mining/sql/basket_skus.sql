SELECT DISTINCT order_id, sku_id FROM $effective_sales WHERE sku_id IS NOT NULL
