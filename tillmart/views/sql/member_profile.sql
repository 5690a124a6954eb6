SELECT l.order_id, l.member_id, l.sku_id, traits.* EXCLUDE (member_id)
FROM $reported_lines l JOIN $buyer_traits traits ON traits.member_id IS NOT DISTINCT FROM l.member_id
