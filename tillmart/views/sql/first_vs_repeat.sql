SELECT order_id, member_id, sku_id, paid_ts, lifetime_rank, ytd_rank, purchase_type_lifetime, purchase_type_ytd
FROM $lines_in_context
