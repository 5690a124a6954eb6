SELECT * EXCLUDE (prior_year_kids) FROM $prior_year_audience
