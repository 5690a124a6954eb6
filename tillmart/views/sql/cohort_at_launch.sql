SELECT * EXCLUDE (cohort_ytd) FROM $member_cohorts
