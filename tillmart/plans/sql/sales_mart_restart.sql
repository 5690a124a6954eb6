WITH early_lines AS (SELECT * FROM order_lines WHERE ingest_ts < TIMESTAMP '2025-01-01'),
first_run AS (WITH order_lines AS (FROM early_lines) FROM $mart_year_totals)
SELECT unnest(['first', 'stopped']) AS stage, '20250101' AS batch_date, * FROM first_run
UNION ALL
SELECT 'restarted', '20250901', * FROM $mart_year_totals
