SELECT order_id, sku_id, txn_date, campaign FROM $labelled_lines
