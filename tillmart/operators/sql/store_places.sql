-- One row for each time that a store's lines appear in the mart.
SELECT store_id, places.city, province, city_tier, maturity
FROM (SELECT DISTINCT * FROM stores LEFT JOIN city_maturity USING (city)) places
LEFT JOIN city_tiers USING (city)
