SELECT *, dense_rank() OVER lifetime AS lifetime_rank, dense_rank() OVER this_year AS ytd_rank
FROM $purchase_events
WINDOW lifetime AS (PARTITION BY member_id ORDER BY paid_ts NULLS LAST),
    this_year AS (PARTITION BY member_id, year(paid_ts) ORDER BY paid_ts)
