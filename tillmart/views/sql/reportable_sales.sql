SELECT txn_date, cal_year, cal_month, fiscal_year, fiscal_month, fiscal_week, campaign, distributor, store_id,
    store_name, sale_type, is_effective, member_id, order_id, sku_id, qty, list_amount, join_date
FROM $labelled_lines
