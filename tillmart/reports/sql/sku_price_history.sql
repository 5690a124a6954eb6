WITH days AS (
    SELECT sku_id, txn_date, product_rrp AS unit_price
    FROM $effective_sales
    WHERE qty > 0 AND sku_id IS NOT NULL AND txn_date IS NOT NULL AND product_rrp IS NOT NULL
    GROUP BY sku_id, txn_date, product_rrp
    QUALIFY row_number() OVER (PARTITION BY sku_id, txn_date ORDER BY count(*) DESC, product_rrp DESC) = 1
),
changes AS (FROM days QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY sku_id ORDER BY txn_date))
SELECT sku_id, txn_date AS valid_from, lead(txn_date) OVER (PARTITION BY sku_id ORDER BY txn_date) - 1 AS valid_to,
    unit_price,
    CASE WHEN unit_price >= 800 THEN 'HPP' WHEN unit_price >= 300 THEN 'MPP' WHEN unit_price > 0 THEN 'LPP' END
        AS price_band,
    p.price_band AS catalog_band
FROM changes LEFT JOIN $product_catalog p USING (sku_id)
