WITH RECURSIVE cards AS (SELECT DISTINCT order_id, member_id FROM order_lines),
links AS (
    SELECT DISTINCT a.member_id, b.member_id AS partner
    FROM cards a JOIN cards b ON a.order_id = b.order_id AND a.member_id != b.member_id
), reach(member_id, origin) AS (
    SELECT DISTINCT member_id, member_id FROM links
    UNION SELECT partner, origin FROM reach JOIN links USING (member_id) WHERE origin < partner
), grouped AS (SELECT member_id, min(origin) AS group_id FROM reach GROUP BY member_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE links.member_id = grouped.member_id) AS links
FROM grouped
