WITH l AS (
    SELECT DISTINCT member_id, date_trunc('month', paid_ts)::DATE AS paid_month, ingest_ts::DATE AS arrived
    FROM $member_lines WHERE paid_ts IS NOT NULL
),
buyers AS (
    SELECT m.member_id, m.paid_month,
        min(l.paid_month) FILTER (l.arrived <= last_day(m.paid_month)) IS NOT DISTINCT FROM m.paid_month AS looked_new,
        min(l.paid_month) = m.paid_month AS is_new
    FROM (SELECT DISTINCT member_id, paid_month FROM l) m JOIN l USING (member_id)
    GROUP BY m.member_id, m.paid_month
)
SELECT paid_month, count(*) FILTER (looked_new) AS at_close,
    count(*) FILTER (looked_new AND NOT is_new) AS withdrawn,
    count(*) FILTER (is_new AND NOT looked_new) AS added,
    count(*) FILTER (is_new) AS final
FROM buyers WHERE looked_new OR is_new
GROUP BY paid_month
