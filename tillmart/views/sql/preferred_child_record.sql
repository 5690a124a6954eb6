SELECT DISTINCT ON (member_id) member_id, birthday, created_ts,
    (2025 - year(birthday))::INTEGER AS kid_age,
    CASE
        WHEN kid_age BETWEEN 0 AND 2 THEN '0-2'
        WHEN kid_age BETWEEN 3 AND 5 THEN '3-5'
        WHEN kid_age BETWEEN 6 AND 8 THEN '6-8'
        WHEN kid_age BETWEEN 9 AND 12 THEN '9-12'
        WHEN kid_age BETWEEN 14 AND 17 THEN '13-17'
        WHEN kid_age >= 18 THEN '18+'
        ELSE 'unknown'
    END AS kid_age_band
FROM birthday_history
WHERE person_type = 2 AND status != 0
ORDER BY member_id, status = 2 DESC, created_ts DESC NULLS FIRST, birthday DESC NULLS LAST
