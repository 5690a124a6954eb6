SELECT order_id, member_id, sku_id, txn_date, prior_year_adult, prior_year_kids FROM $lines_in_context
