WITH l AS (FROM order_lines WHERE is_list_sale = 1 AND store_id IS NOT NULL AND txn_date IS NOT NULL),
days AS (SELECT DISTINCT store_id, txn_date FROM l),
totals AS (
    SELECT store_id, count(*) AS lines, count(DISTINCT txn_date) AS trading, max(txn_date) - min(txn_date) + 1 AS life
    FROM l GROUP BY store_id
),
runs AS (
    SELECT earlier.store_id, earlier.txn_date + 1 AS first_day, later.txn_date IS NULL AS is_open,
        coalesce(later.txn_date - 1, (SELECT least(max(txn_date), max(ingest_ts)::DATE) FROM l)) AS last_day
    FROM days earlier
    ASOF LEFT JOIN days later ON later.store_id = earlier.store_id AND earlier.txn_date < later.txn_date
),
sized AS (
    SELECT *, (last_day - first_day + 1)::INTEGER AS silent_days, life - if(is_open, 0, silent_days) AS other_days
    FROM runs JOIN totals USING (store_id)
)
SELECT store_id, first_day, last_day, silent_days, lines / other_days * silent_days AS missing_lines, is_open
FROM sized
WHERE silent_days > 0 AND trading * pow((other_days - trading + 1) / (other_days + 2), silent_days) < 0.01
