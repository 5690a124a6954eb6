SELECT * EXCLUDE (prior_year_core_line) FROM $prior_year_lines
