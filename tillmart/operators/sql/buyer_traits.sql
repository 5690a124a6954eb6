-- The traits of every id on an order line, including the guests' null.
SELECT buyer.member_id,
    if(buyer.member_id IS NULL, 'non_member', d.gender) AS gender,
    if(buyer.member_id IS NULL, 'non_member', d.age::VARCHAR) AS age,
    if(buyer.member_id IS NULL, 'non_member', d.has_kid) AS has_kid,
    coalesce(child.kid_age_band, 'unknown') AS kid_age_band,
    if(buyer.member_id IS NULL, 'non_member', s.shopper_segment) AS shopper_segment,
    coalesce(d.age_band, 'age_unknown') AS age_band,
    coalesce(d.has_birthday_info, 'N') AS has_birthday_info,
    if(buyer.member_id IS NULL, 'non_member', d.tier) AS tier
FROM (SELECT DISTINCT member_id FROM order_lines) buyer
LEFT JOIN $member_demographics d ON d.member_id = buyer.member_id
LEFT JOIN $shopper_segment s ON s.member_id = d.member_id
LEFT JOIN $preferred_child_record child ON child.member_id = buyer.member_id
