SELECT txn_date, cal_year, cal_month, fiscal_year, fiscal_month, fiscal_week, campaign,
    distributor, store_id, store_name, sale_type, is_effective, l.member_id, order_id, sku_id, sku_name, qty,
    list_amount, gender, age, has_kid, kid_age_band, shopper_segment, city, province, city_tier,
    coalesce(maturity, 'not specified') AS city_maturity,
    join_date, age_band, has_birthday_info, tier, cohort_at_launch, cohort_ytd,
    prior_year_same_line, prior_year_adult, prior_year_kids, prior_year_core_line,
    catalog_line, launch_date, product_status, list_price, price_band, age_mark, audience,
    lifetime_rank, ytd_rank, purchase_type_lifetime, purchase_type_ytd,
    if(order_qty >= 2, 'Y', 'N') AS basket_multi_unit,
    basket_other_sku, basket_other_sku_same_line, basket_other_line,
    '20250901' AS batch_date, TIMESTAMP '2025-09-01' AS load_ts
FROM $lines_in_context l
JOIN $buyer_traits traits ON traits.member_id IS NOT DISTINCT FROM l.member_id
LEFT JOIN $store_places USING (store_id)
LEFT JOIN $order_quantity USING (order_id, txn_date)
