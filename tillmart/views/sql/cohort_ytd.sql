SELECT order_id, member_id, sku_id, cohort_ytd FROM $member_cohorts
