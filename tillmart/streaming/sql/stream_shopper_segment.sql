SELECT member_id, shopper_segment,
    min(txn_date) FILTER (is_adult IS NOT TRUE) AS first_kids_date,
    min(txn_date) FILTER (is_adult) AS first_adult_date
FROM $member_lines LEFT JOIN $sku_age_marks USING (sku_id) JOIN $shopper_segment USING (member_id)
GROUP BY ALL
