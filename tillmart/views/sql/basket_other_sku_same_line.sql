SELECT order_id, sku_id, product_line, basket_other_sku_same_line FROM $basket_variety
