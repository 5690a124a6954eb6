WITH l AS (FROM $member_lines LEFT JOIN $sku_age_marks USING (sku_id) WHERE txn_date < DATE '2025-09-01'),
starters AS (
    SELECT (DATE '2025-08-31' - first_day) // 7 AS weeks_seen,
        (min(txn_date) FILTER (txn_date > first_day) - first_day + 6) // 7 AS weeks_waited,
        CASE WHEN bool_and(is_adult IS TRUE) FILTER (txn_date = first_day) THEN 'only_adult'
            WHEN bool_and(is_adult IS NOT TRUE) FILTER (txn_date = first_day) THEN 'only_kids'
            ELSE 'both_kids_and_adult' END AS first_segment
    FROM l JOIN (SELECT member_id, min(txn_date) AS first_day FROM l GROUP BY ALL) USING (member_id)
    GROUP BY member_id, first_day
),
weeks AS (
    SELECT first_segment, week::INTEGER AS week, count(*) AS waiting, count(*) FILTER (weeks_waited = week) AS returned
    FROM starters, unnest(generate_series(1, least(weeks_seen, weeks_waited))) passed(week)
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY first_segment ORDER BY week) AS returned_share
FROM weeks WHERE returned > 0
