SELECT order_id, sku_id, audience FROM $labelled_lines
