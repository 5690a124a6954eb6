SELECT order_id, sku_id, product_status FROM $labelled_lines
