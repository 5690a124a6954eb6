SELECT DISTINCT * FROM stores LEFT JOIN city_maturity USING (city)
