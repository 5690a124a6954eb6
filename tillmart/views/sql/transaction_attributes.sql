SELECT * EXCLUDE (campaign, sale_type) FROM $reportable_sales
