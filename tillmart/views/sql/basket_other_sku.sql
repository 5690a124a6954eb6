SELECT order_id, sku_id, product_line, basket_other_sku FROM $basket_variety
