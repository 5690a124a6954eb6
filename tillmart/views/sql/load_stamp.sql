SELECT *, '20250901' AS batch_date, TIMESTAMP '2025-09-01' AS load_ts FROM $reportable_sales
