SELECT cal_year, catalog_line,
    CASE WHEN txn_date < launch_date THEN 'before launch' WHEN txn_date < launch_date + 91 THEN 'launch quarter'
        WHEN txn_date < launch_date + 365 THEN 'rest of first year' WHEN txn_date < launch_date + 730 THEN 'second year'
        WHEN txn_date >= launch_date + 730 THEN 'older' ELSE 'unknown' END AS life_stage,
    count(DISTINCT sku_id) AS skus, coalesce(sum(qty), 0)::BIGINT AS net_qty, sum(net)::DECIMAL(28, 2) AS net_amount,
    sum(net)::DOUBLE / nullif(sum(sum(net)) OVER (PARTITION BY cal_year, catalog_line), 0)::DOUBLE AS sales_share
FROM $labelled_lines
GROUP BY cal_year, catalog_line, life_stage
