SELECT * EXCLUDE (prior_year_adult) FROM $prior_year_audience
