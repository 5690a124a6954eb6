SELECT sku_id, age_mark, min_age FROM $sku_age_marks WHERE is_adult
