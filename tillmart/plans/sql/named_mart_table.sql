WITH first_lines AS (SELECT * FROM order_lines WHERE ingest_ts < TIMESTAMP '2025-01-01'),
later_lines AS (SELECT * FROM order_lines WHERE ingest_ts < TIMESTAMP '2025-08-01'),
first_run AS (WITH order_lines AS (FROM first_lines) FROM $mart_year_buyers),
second_run AS (WITH order_lines AS (FROM later_lines) FROM $mart_year_buyers)
SELECT 'first' AS stage, '20250101' AS batch_date, * FROM first_run
UNION ALL
SELECT 'refreshed', '20250901', * FROM second_run
UNION ALL
SELECT 'merged', '20250901', * FROM $mart_year_buyers
