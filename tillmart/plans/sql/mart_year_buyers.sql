SELECT cal_year, count(*) AS mart_rows, count(DISTINCT member_id) FILTER (is_effective) AS buyers,
    coalesce(sum(list_amount), 0)::DECIMAL(28, 2) AS list_amount
FROM $sales_mart
GROUP BY cal_year
