SELECT order_id, sku_id,
    coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT AS sold_qty,
    (sum(-qty) FILTER (qty < 0))::BIGINT AS returned_qty,
    min(txn_date) FILTER (qty > 0) AS sale_date,
    min(txn_date) FILTER (qty < 0) AS return_date,
    (return_date - sale_date)::INTEGER AS days_to_return,
    if(sold_qty = 0, 'unmatched', ['partial', 'full', 'excess'][sign(returned_qty - sold_qty) + 2]) AS outcome
FROM order_lines
WHERE is_list_sale = 1 AND sku_id IS NOT NULL
GROUP BY order_id, sku_id
HAVING min(qty) < 0
