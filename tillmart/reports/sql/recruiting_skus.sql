WITH l AS $member_lines,
firsts AS (SELECT member_id, min(paid_ts) AS first_ts FROM l GROUP BY ALL),
waits AS (
    SELECT member_id, min(paid_ts::DATE - first_ts::DATE) AS wait
    FROM l JOIN firsts USING (member_id) WHERE paid_ts > first_ts GROUP BY ALL
)
SELECT sku_id, count(*) AS recruits, count(wait) AS repeat_members, count(*) FILTER (wait <= 90) AS repeat_90d,
    avg(wait) AS mean_wait_days
FROM (SELECT DISTINCT member_id, sku_id FROM l JOIN firsts USING (member_id) WHERE paid_ts = first_ts)
LEFT JOIN waits USING (member_id)
WHERE sku_id IS NOT NULL
GROUP BY sku_id
