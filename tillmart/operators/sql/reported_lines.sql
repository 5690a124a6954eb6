-- The lines that reports show, with their value net of returns.
SELECT *, coalesce(abs(list_amount) * sign(qty), 0) AS net
FROM order_lines
WHERE is_list_sale = 1 AND distributor != 'LBR'
