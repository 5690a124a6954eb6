SELECT order_id, member_id, sku_id, sale_type FROM $labelled_lines
