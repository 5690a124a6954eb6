WITH lines AS (
    SELECT sku_id, date_trunc('month', txn_date)::DATE AS sale_month, (net * 100)::HUGEINT AS cents,
        coalesce(qty, 0) AS qty
    FROM $reported_lines WHERE sku_id IS NOT NULL AND txn_date IS NOT NULL
), skus AS (
    SELECT sale_month, sku_id, sum(cents) AS cents, sum(qty) AS qty,
        sum(old_cents) AS old_cents, sum(old_qty) AS old_qty, sum(qty) > 0 AND sum(old_qty) > 0 AS kept
    FROM (
        SELECT *, 0 AS old_cents, 0 AS old_qty FROM lines
        UNION ALL SELECT sku_id, (sale_month + INTERVAL 1 YEAR)::DATE, 0, 0, cents, qty FROM lines
    )
    WHERE sale_month >= (SELECT min(sale_month) + INTERVAL 1 YEAR FROM lines)
        AND sale_month <= (SELECT max(sale_month) FROM lines)
    GROUP BY ALL
), in_cents AS (
    SELECT sale_month, catalog_line, sum(old_cents) AS prior_amount,
        sum(qty) FILTER (kept) * sum(old_cents) FILTER (kept) // sum(old_qty) FILTER (kept)
            - sum(old_cents) FILTER (kept) AS volume_effect,
        sum(qty * old_cents // nullif(old_qty, 0) - old_cents) FILTER (kept) - volume_effect AS mix_effect,
        sum(cents - qty * old_cents // nullif(old_qty, 0)) FILTER (kept) AS price_effect,
        sum(cents - old_cents) FILTER (qty > 0 AND old_qty <= 0) AS gained_effect,
        sum(cents - old_cents) FILTER (qty <= 0) AS lost_effect,
        sum(cents) AS net_amount
    FROM skus LEFT JOIN products USING (sku_id)
    GROUP BY sale_month, catalog_line
)
SELECT sale_month, catalog_line,
    (coalesce(COLUMNS('_amount|_effect'), 0)::DECIMAL(26, 0) * 0.01)::DECIMAL(28, 2)
FROM in_cents
