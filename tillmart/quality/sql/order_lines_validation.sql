SELECT order_id, member_id, sku_id, store_id, txn_date, ingest_ts,
    concat_ws(',',
        if(sku_id IS NULL OR store_id IS NULL, 'missing_key', NULL),
        if(txn_date IS NULL OR paid_ts IS NULL, 'missing_time', NULL),
        if(qty IS NULL OR list_amount IS NULL, 'missing_measure', NULL),
        if(distributor IS NULL, 'missing_distributor', NULL),
        if(is_effective IS NOT NULL AND is_list_sale IN (0, 1), NULL, 'bad_flag'),
        if(cal_year != year(txn_date) OR cal_month != month(txn_date), 'calendar_mismatch', NULL),
        if(txn_date < join_date, 'before_join', NULL),
        if(count(*) OVER copies > 1, 'repeated', NULL)
    ) AS problems
FROM order_lines
WINDOW copies AS (
    PARTITION BY order_id, member_id, sku_id, store_id, store_name, distributor, paid_ts, txn_date, cal_year,
        cal_month, fiscal_year, fiscal_month, fiscal_week, qty, list_amount, product_rrp, is_list_sale,
        is_effective, product_line, join_date, reg_channel, ytd_member_label
)
QUALIFY problems != ''
