SELECT DISTINCT ON (p.member_id, order_id, paid_ts) p.*, created_ts AS record_ts, birthday AS child_birthday,
    (year(paid_ts) - year(birthday))::INTEGER AS kid_age
FROM $purchase_events p
LEFT JOIN birthday_history h ON h.member_id = p.member_id AND person_type = 2 AND status != 0 AND created_ts <= paid_ts
WHERE paid_ts IS NOT NULL
ORDER BY status = 2 DESC, created_ts DESC, birthday DESC NULLS LAST
