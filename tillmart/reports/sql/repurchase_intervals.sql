WITH gaps AS (
    SELECT paid_ts, row_number() OVER w AS number, paid_ts::DATE - (lag(paid_ts) OVER w)::DATE AS gap
    FROM (SELECT DISTINCT member_id, paid_ts FROM $member_lines WHERE paid_ts IS NOT NULL)
    WINDOW w AS (PARTITION BY member_id ORDER BY paid_ts)
)
SELECT year(paid_ts)::INTEGER AS paid_year, least(number, 10)::INTEGER AS purchase_number,
    count(*) AS purchases, avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) + 1) // 2]::INTEGER AS median_days,
    list(gap ORDER BY gap)[(9 * count(*) + 9) // 10]::INTEGER AS p90_days
FROM gaps
WHERE number > 1
GROUP BY ALL
