SELECT * FROM order_lines WHERE is_list_sale = 1 AND is_effective
