SELECT order_id, txn_date, member_id, sum(qty)::BIGINT AS order_qty
FROM order_lines
WHERE member_id IS NOT NULL AND is_list_sale = 1
GROUP BY ALL
