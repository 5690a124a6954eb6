WITH days AS (
    SELECT member_id, txn_date,
        CASE WHEN bool_and(bool_and(is_adult IS TRUE)) OVER so_far THEN 'only_adult'
            WHEN bool_and(bool_and(is_adult IS NOT TRUE)) OVER so_far THEN 'only_kids'
            ELSE 'both_kids_and_adult' END AS shopper_segment
    FROM $member_lines LEFT JOIN $sku_age_marks USING (sku_id)
    WHERE txn_date IS NOT NULL
    GROUP BY member_id, txn_date
    WINDOW so_far AS (PARTITION BY member_id ORDER BY txn_date)
)
SELECT member_id, min(txn_date) AS valid_from,
    lead(min(txn_date)) OVER (PARTITION BY member_id ORDER BY min(txn_date)) - 1 AS valid_to, shopper_segment
FROM days
GROUP BY member_id, shopper_segment
