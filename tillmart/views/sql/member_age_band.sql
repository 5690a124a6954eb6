SELECT member_id, age, age_band FROM $member_demographics
