SELECT order_id, l.member_id, sku_id, txn_date, qty, list_amount, ingest_ts, campaign, price_band, audience, tier
FROM $labelled_lines l JOIN $buyer_traits traits ON traits.member_id IS NOT DISTINCT FROM l.member_id
