WITH b AS (SELECT DISTINCT member_id, year(txn_date) AS y, product_line FROM $member_lines WHERE txn_date IS NOT NULL),
classed AS (
    SELECT product_line, y, CASE
        WHEN EXISTS (FROM b o WHERE o.member_id = b.member_id AND o.y = b.y - 1 AND o.product_line = b.product_line)
            THEN 'retained'
        WHEN EXISTS (FROM b o WHERE o.member_id = b.member_id AND o.y = b.y - 1) THEN 'switched_in'
        WHEN EXISTS (FROM b o WHERE o.member_id = b.member_id AND o.y < b.y) THEN 'reactivated'
        ELSE 'new' END AS origin, NULL AS fate
    FROM b
    UNION ALL
    SELECT product_line, y + 1, NULL, CASE
        WHEN EXISTS (FROM b o WHERE o.member_id = b.member_id AND o.y = b.y + 1 AND o.product_line = b.product_line)
            THEN 'stayed'
        WHEN EXISTS (FROM b o WHERE o.member_id = b.member_id AND o.y = b.y + 1) THEN 'switched_out'
        ELSE 'lapsed' END
    FROM b
)
SELECT product_line, y::INTEGER AS sale_year, count(origin) AS buyers,
    count(*) FILTER (origin = 'retained') AS retained,
    count(*) FILTER (origin = 'switched_in') AS switched_in,
    count(*) FILTER (origin = 'reactivated') AS reactivated,
    count(*) FILTER (origin = 'new') AS new_buyers,
    count(*) FILTER (fate = 'switched_out') AS switched_out,
    count(*) FILTER (fate = 'lapsed') AS lapsed
FROM classed
WHERE product_line IS NOT NULL
GROUP BY ALL
HAVING count(origin) > 0
