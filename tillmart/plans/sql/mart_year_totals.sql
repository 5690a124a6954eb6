SELECT cal_year, count(*) AS mart_rows,
    count(*) FILTER (purchase_type_lifetime = 'lifetime_initial') AS initial_rows,
    coalesce(sum(list_amount), 0)::DECIMAL(28, 2) AS list_amount
FROM $sales_mart
GROUP BY cal_year
