SELECT member_id, count(*) AS child_records, count(*) FILTER (status != 0) AS usable_records,
    best.birthday, best.created_ts
FROM birthday_history LEFT JOIN $preferred_child_record best USING (member_id)
WHERE person_type = 2
GROUP BY ALL
