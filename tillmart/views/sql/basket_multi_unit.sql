SELECT order_id, l.member_id, sku_id, txn_date, qty, order_qty, if(order_qty >= 2, 'Y', 'N') AS basket_multi_unit
FROM $reported_lines l LEFT JOIN $order_quantity USING (order_id, txn_date)
