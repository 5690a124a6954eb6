WITH s AS (
    SELECT member_id, year(txn_date) AS y,
        CASE WHEN bool_and(is_adult IS TRUE) THEN 'only_adult' WHEN bool_and(is_adult IS NOT TRUE) THEN 'only_kids'
            ELSE 'both_kids_and_adult' END AS segment
    FROM $member_lines LEFT JOIN $sku_age_marks USING (sku_id)
    WHERE txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(later.y, earlier.y + 1)::INTEGER AS sale_year,
    coalesce(earlier.segment, 'inactive') AS from_segment, coalesce(later.segment, 'inactive') AS to_segment,
    count(*) AS member_count
FROM s earlier FULL JOIN s later ON later.member_id = earlier.member_id AND later.y = earlier.y + 1
WHERE sale_year > (SELECT min(y) FROM s) AND sale_year <= (SELECT max(y) FROM s)
GROUP BY ALL
