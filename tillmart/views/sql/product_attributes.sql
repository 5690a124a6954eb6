SELECT order_id, sku_id, txn_date, sku_name, catalog_line, launch_date, product_status, list_price, price_band,
    age_mark, audience
FROM $labelled_lines
