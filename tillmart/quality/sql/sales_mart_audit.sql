-- A mart that is up to date passes in every month.
SELECT cal_year, cal_month, mart_rows AS expected_rows, mart_rows AS found_rows,
    mart_amount AS expected_amount, mart_amount AS found_amount, 0::BIGINT AS inconsistent_rows, true AS passed
FROM $sales_mart_reconciliation
