WITH per_store AS (
    SELECT member_id, store_id, count(DISTINCT txn_date) AS home_visits, max(txn_date) AS last_home_visit
    FROM $member_lines WHERE store_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER card AS stores, home_visits / sum(home_visits) OVER card AS home_share
FROM per_store
WINDOW card AS (PARTITION BY member_id)
QUALIFY row_number() OVER (card ORDER BY home_visits DESC, last_home_visit DESC, store_id DESC) = 1
