-- Labelled lines with what other lines say about them: ranks, last year's purchases and the basket.
WITH valid AS $effective_sales,
adult AS (SELECT sku_id FROM $sku_age_marks WHERE is_adult),
past AS (SELECT DISTINCT member_id, year(txn_date) + 1 AS next_year, product_line, sku_id FROM valid)
SELECT l.*, r.lifetime_rank, r.ytd_rank,
    CASE WHEN l.member_id IS NULL THEN 'non_member' WHEN r.order_id IS NOT NULL
        THEN if(lifetime_rank = 1, 'lifetime_initial', 'lifetime_repurchase') END AS purchase_type_lifetime,
    CASE WHEN l.member_id IS NULL THEN 'non_member' WHEN r.order_id IS NOT NULL
        THEN if(ytd_rank = 1, 'ytd_initial', 'ytd_repurchase') END AS purchase_type_ytd,
    if(history.same_line, 'Y', 'N') AS prior_year_same_line,
    if(history.core_line, 'Y', 'N') AS prior_year_core_line,
    if(history.for_adults, 'Y', 'N') AS prior_year_adult,
    if(history.for_kids, 'Y', 'N') AS prior_year_kids,
    if(basket.other_sku, 'Y', 'N') AS basket_other_sku,
    if(basket.other_sku_same_line, 'Y', 'N') AS basket_other_sku_same_line,
    if(basket.other_line, 'Y', 'N') AS basket_other_line
FROM $labelled_lines l
LEFT JOIN $purchase_ranks r ON r.member_id = l.member_id AND r.order_id = l.order_id AND r.paid_ts = l.paid_ts
LEFT JOIN LATERAL (
    SELECT bool_or(past.product_line = l.product_line) AS same_line,
        bool_or(past.product_line IN ('CITY', 'NINJAGO', 'MONKIE KID', 'FRIENDS', 'DREAMZZZ', 'DUPLO')) AS core_line,
        bool_or(past.sku_id IN (FROM adult)) AS for_adults,
        bool_or(past.sku_id NOT IN (FROM adult)) AS for_kids
    FROM past WHERE past.member_id = l.member_id AND past.next_year = year(l.txn_date)
) history ON true
LEFT JOIN LATERAL (
    SELECT bool_or(valid.sku_id != l.sku_id) AS other_sku,
        bool_or(valid.sku_id != l.sku_id AND valid.product_line = l.product_line) AS other_sku_same_line,
        bool_or(valid.product_line != l.product_line) AS other_line
    FROM valid WHERE valid.order_id = l.order_id
) basket ON true
