SELECT order_id, member_id, sku_id, txn_date, product_line, prior_year_same_line, prior_year_core_line
FROM $lines_in_context
