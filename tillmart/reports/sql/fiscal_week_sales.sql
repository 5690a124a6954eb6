WITH l AS (FROM $reported_lines WHERE fiscal_year IS NOT NULL AND fiscal_week IS NOT NULL),
to_date AS (
    SELECT w.*, l.net, l.member_id, l.is_effective,
        l.fiscal_year = w.fiscal_year AS same_year, l.fiscal_week = w.fiscal_week AS same_week
    FROM (SELECT DISTINCT distributor, fiscal_year, fiscal_week FROM l) w
    JOIN l ON l.distributor = w.distributor AND l.fiscal_week <= w.fiscal_week
        AND l.fiscal_year BETWEEN w.fiscal_year - 1 AND w.fiscal_year
)
SELECT distributor, fiscal_year, fiscal_week,
    sum(if(same_year AND same_week, net, 0))::DECIMAL(28, 2) AS net_amount,
    sum(if(same_year, net, 0))::DECIMAL(28, 2) AS ytd_amount,
    sum(if(NOT same_year AND same_week, net, 0))::DECIMAL(28, 2) AS prior_amount,
    sum(if(NOT same_year, net, 0))::DECIMAL(28, 2) AS prior_ytd_amount,
    count(DISTINCT member_id) FILTER (same_year AND is_effective) AS ytd_buyers
FROM to_date
GROUP BY ALL
