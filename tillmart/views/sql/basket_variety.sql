SELECT order_id, sku_id, product_line, is_effective, basket_other_sku, basket_other_sku_same_line, basket_other_line
FROM $lines_in_context
