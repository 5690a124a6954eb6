SELECT order_id, sku_id, list_price, price_band FROM $labelled_lines
