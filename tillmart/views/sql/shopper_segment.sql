SELECT member_id,
    bool_or(is_adult IS TRUE)::INTEGER AS bought_adult,
    bool_or(is_adult IS NOT TRUE)::INTEGER AS bought_kids,
    CASE WHEN bought_adult = 0 THEN 'only_kids' WHEN bought_kids = 0 THEN 'only_adult' ELSE 'both_kids_and_adult' END
        AS shopper_segment
FROM $member_lines LEFT JOIN $sku_age_marks USING (sku_id)
GROUP BY member_id
