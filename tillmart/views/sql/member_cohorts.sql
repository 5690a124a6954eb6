SELECT order_id, member_id, sku_id, join_date, launch_date, cohort_at_launch, cohort_ytd FROM $labelled_lines
