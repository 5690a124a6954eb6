WITH totals AS (
    SELECT store_id, cal_year, sku_id, sum(net)::DECIMAL(28, 2) AS net_amount
    FROM $reported_lines
    WHERE store_id IS NOT NULL AND cal_year IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY ALL HAVING sum(net) > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(net_amount) OVER best AS reached,
        sum(net_amount) OVER (PARTITION BY store_id, cal_year) AS total
    FROM totals
    WINDOW best AS (PARTITION BY store_id, cal_year ORDER BY net_amount DESC, sku_id)
)
SELECT store_id, cal_year, sku_id, net_amount, place::INTEGER AS sales_rank, reached / total AS cumulative_share,
    CASE WHEN reached - net_amount < total * 0.8 THEN 'A' WHEN reached - net_amount < total * 0.95 THEN 'B'
        ELSE 'C' END AS abc_class,
    coalesce(product_status, 'NOT FOUND') AS product_status
FROM ranked LEFT JOIN assortment USING (sku_id)
