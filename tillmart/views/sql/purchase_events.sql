SELECT DISTINCT member_id, order_id, paid_ts FROM $member_lines
