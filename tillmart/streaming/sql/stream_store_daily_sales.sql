SELECT store_id, txn_date, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS net_qty,
    sum(net)::DECIMAL(28, 2) AS net_amount, sum(if(member_id IS NULL, 0, net))::DECIMAL(28, 2) AS member_amount
FROM $reported_lines
GROUP BY ALL
