WITH firsts AS (
    SELECT member_id, product_line, min(txn_date) AS first_day
    FROM $member_lines WHERE product_line IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
),
entries AS (FROM firsts QUALIFY first_day = min(first_day) OVER (PARTITION BY member_id)),
sizes AS (SELECT product_line, count(*) AS entrants FROM entries GROUP BY ALL)
SELECT entries.product_line AS entry_line, later.product_line AS later_line, entrants, count(*) AS adopters,
    avg(later.first_day - entries.first_day) AS mean_days, adopters / entrants AS adoption_rate
FROM entries
JOIN sizes USING (product_line)
JOIN firsts later ON later.member_id = entries.member_id AND later.first_day > entries.first_day
GROUP BY entry_line, later_line, entrants
