-- Products with their launch date, price band and audience.
SELECT p.*, marks.is_adult,
    coalesce(on_street_date, planned_launch_date) AS launch_date,
    CASE WHEN list_price >= 800 THEN 'HPP' WHEN list_price >= 300 THEN 'MPP' WHEN list_price > 0 THEN 'LPP' END
        AS price_band
FROM products p JOIN $sku_age_marks marks USING (sku_id)
