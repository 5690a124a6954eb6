WITH purchases AS (
    SELECT member_id, product_line, paid_ts, arg_max(price_band, list_price) AS from_band
    FROM $member_lines JOIN $product_catalog USING (sku_id)
    WHERE paid_ts IS NOT NULL AND product_line IS NOT NULL AND list_price > 0
    GROUP BY ALL
), moves AS (
    SELECT *, lead(from_band) OVER (PARTITION BY member_id, product_line ORDER BY paid_ts) AS to_band FROM purchases
)
SELECT product_line, from_band, to_band, count(*) AS transitions, count(DISTINCT member_id) AS member_count,
    count(*) / sum(count(*)) OVER (PARTITION BY product_line, from_band) AS transition_share
FROM moves
WHERE to_band IS NOT NULL
GROUP BY product_line, from_band, to_band
