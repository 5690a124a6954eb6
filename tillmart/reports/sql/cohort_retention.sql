WITH l AS (
    SELECT member_id, net, paid_ts,
        date_trunc('month', min(paid_ts) OVER (PARTITION BY member_id))::DATE AS cohort_month,
        datediff('month', cohort_month, paid_ts) AS age
    FROM $member_lines WHERE paid_ts IS NOT NULL
), grid AS (
    SELECT cohort_month,
        unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(paid_ts) FROM l))))::INTEGER
            AS month_offset
    FROM (SELECT DISTINCT cohort_month FROM l)
)
SELECT cohort_month, month_offset, count(DISTINCT member_id) AS cohort_size,
    count(DISTINCT member_id) FILTER (age = month_offset) AS active_members,
    active_members / cohort_size AS retention,
    (sum(net) FILTER (age <= month_offset))::DECIMAL(28, 2) AS cumulative_amount
FROM grid JOIN l USING (cohort_month)
GROUP BY cohort_month, month_offset
