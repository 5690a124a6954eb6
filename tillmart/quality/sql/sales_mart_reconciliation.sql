WITH source AS (
    SELECT cal_year, cal_month, count(*) AS source_lines,
        count(*) FILTER (is_list_sale IS DISTINCT FROM 1) AS not_list_sale,
        count(*) FILTER (is_list_sale = 1 AND distributor IS NULL) AS no_distributor,
        count(*) FILTER (is_list_sale = 1 AND distributor = 'LBR') AS excluded_distributor,
        source_lines - not_list_sale - no_distributor - excluded_distributor AS reportable_lines,
        sum(list_amount) FILTER (is_list_sale = 1 AND distributor != 'LBR') AS amount
    FROM order_lines GROUP BY cal_year, cal_month
), mart AS (
    SELECT cal_year, cal_month, count(*) AS mart_rows, sum(list_amount) AS amount FROM $sales_mart GROUP BY ALL
)
SELECT source.* EXCLUDE (amount), coalesce(mart_rows, 0) AS mart_rows,
    coalesce(source.amount, 0)::DECIMAL(28, 2) AS reportable_amount,
    coalesce(mart.amount, 0)::DECIMAL(28, 2) AS mart_amount
FROM source LEFT JOIN mart
    ON mart.cal_year IS NOT DISTINCT FROM source.cal_year AND mart.cal_month IS NOT DISTINCT FROM source.cal_month
