-- Reported lines with the labels that come from the calendar and the catalog.
SELECT l.*, p.sku_name, p.catalog_line, p.launch_date, p.list_price, p.price_band, p.age_mark,
    coalesce(w.campaign, 'OTHERS') AS campaign,
    if(member_id IS NULL, 'non_member', 'member') AS sale_type,
    coalesce(a.product_status, 'NOT FOUND') AS product_status,
    if(p.is_adult, 'adult product', 'kids product') AS audience,
    if(member_id IS NULL, 'non_member',
        if(contains(reg_channel, 'SHOP') AND p.launch_date <= join_date, 'new_member', 'existing_member'))
        AS cohort_at_launch,
    if(member_id IS NULL, 'non_member',
        MAP {'SHOP纯新会员': 'new_member', 'SHOP存量会员': 'existing_member'}[ytd_member_label]) AS cohort_ytd
FROM $reported_lines l
LEFT JOIN $campaign_windows w ON l.txn_date BETWEEN w.first_day AND w.last_day
LEFT JOIN $product_catalog p ON p.sku_id = l.sku_id
LEFT JOIN assortment a ON a.sku_id = l.sku_id
