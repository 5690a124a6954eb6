SELECT order_id, sku_id, product_line, basket_other_line FROM $basket_variety
