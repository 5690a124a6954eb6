SELECT * EXCLUDE (product_line, prior_year_same_line) FROM $prior_year_lines
