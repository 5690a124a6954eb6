WITH pieces AS (
    SELECT sku_id, age_mark, ltrim(age_mark, ' ') AS mark,
        regexp_extract_all(mark, '[0-9]+')::DOUBLE[] AS numbers
    FROM products
)
SELECT sku_id, age_mark,
    CASE WHEN mark GLOB '[0-9]*' THEN numbers[1]
        + if(regexp_matches(mark, '^\d+ \d+/\d') AND numbers[3] > 0, numbers[2] / numbers[3], 0) END AS min_age,
    coalesce(min_age >= 13, false) AS is_adult
FROM pieces
