WITH months AS (
    SELECT store_id, date_trunc('month', txn_date)::DATE AS sale_month, sum(net) AS net,
        bool_or(is_effective) AS trades
    FROM $reported_lines
    WHERE store_id IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT own.sale_month, count(*) FILTER (own.trades) AS trading_stores, count(earlier.store_id) AS comparable_stores,
    sum(own.net)::DECIMAL(28, 2) AS net_amount,
    sum(if(earlier.trades, own.net, 0))::DECIMAL(28, 2) AS comparable_amount,
    coalesce(sum(earlier.net), 0)::DECIMAL(28, 2) AS prior_amount,
    comparable_amount / nullif(prior_amount, 0) AS like_for_like
FROM months own
LEFT JOIN months earlier ON earlier.store_id = own.store_id AND own.trades AND earlier.trades
    AND earlier.sale_month + INTERVAL 1 YEAR = own.sale_month
GROUP BY own.sale_month
