SELECT member_id,
    MAP {0: 'gender_unknown', 1: 'male', 2: 'female'}[gender_code] AS gender,
    (2025 - year(birthday))::INTEGER AS age,
    CASE
        WHEN age < 18 THEN '<18'
        WHEN age BETWEEN 18 AND 25 THEN '18-25'
        WHEN age BETWEEN 26 AND 30 THEN '26-30'
        WHEN age BETWEEN 31 AND 35 THEN '31-35'
        WHEN age BETWEEN 36 AND 40 THEN '36-40'
        WHEN age BETWEEN 41 AND 45 THEN '41-45'
        WHEN age BETWEEN 46 AND 50 THEN '46-50'
        WHEN age BETWEEN 51 AND 55 THEN '51-55'
        WHEN age >= 56 THEN '56+'
        ELSE 'age_unknown'
    END AS age_band,
    if(has_kid_flag = 1 OR member_id IN (SELECT member_id FROM birthday_history WHERE person_type = 2),
        'has kid', 'no kid') AS has_kid,
    if(beneficiary_birthday IS NULL, 'N', 'Y') AS has_birthday_info,
    if(tier_code = 'VIP1', 'VIP2', tier_code) AS tier
FROM members
