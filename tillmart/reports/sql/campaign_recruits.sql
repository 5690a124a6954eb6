WITH days AS (
    SELECT member_id, txn_date, sum(net) AS net, coalesce(campaign, 'OTHERS') AS campaign,
        year(coalesce(last_day, txn_date))::INT AS campaign_year
    FROM $member_lines LEFT JOIN $campaign_windows ON txn_date BETWEEN first_day AND last_day
    WHERE txn_date < DATE '2025-09-01'
    GROUP BY ALL
), recruits AS (
    SELECT opening.member_id, opening.campaign, opening.campaign_year, opening.net AS first_net,
        count(later.txn_date) AS later_days, count(*) FILTER (later.campaign = 'OTHERS') AS ordinary_days,
        coalesce(sum(later.net), 0) AS later_net
    FROM (FROM days QUALIFY txn_date = min(txn_date) OVER (PARTITION BY member_id)) opening
    LEFT JOIN days later ON later.member_id = opening.member_id AND later.txn_date - opening.txn_date BETWEEN 1 AND 180
    WHERE opening.txn_date + 180 < DATE '2025-09-01'
    GROUP BY ALL
)
SELECT campaign, campaign_year, count(*) AS recruits, count(*) FILTER (later_days > 0) AS returned,
    count(*) FILTER (ordinary_days > 0) AS returned_between_campaigns,
    sum(first_net)::DECIMAL(28, 2) AS first_day_amount, sum(later_net)::DECIMAL(28, 2) AS later_amount,
    returned / count(*) AS return_rate
FROM recruits
GROUP BY campaign, campaign_year
