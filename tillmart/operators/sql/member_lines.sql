-- The valid purchases of members, with their value net of returns.
SELECT *, coalesce(abs(list_amount) * sign(qty), 0) AS net
FROM $effective_sales
WHERE member_id IS NOT NULL
