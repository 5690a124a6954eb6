WITH counts AS (
    SELECT product_line, (year(txn_date) - year(birthday))::INTEGER AS kid_age, count(DISTINCT member_id) AS buyers
    FROM $member_lines JOIN (SELECT member_id, birthday FROM $preferred_child_record) USING (member_id)
    WHERE product_line IS NOT NULL AND kid_age BETWEEN 0 AND 17
    GROUP BY ALL
)
SELECT *, buyers / sum(buyers) OVER (PARTITION BY kid_age) AS line_share,
    line_share / (sum(buyers) OVER (PARTITION BY product_line) / sum(buyers) OVER ()) AS age_index
FROM counts
