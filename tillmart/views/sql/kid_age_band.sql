SELECT member_id, kid_age, kid_age_band FROM $preferred_child_record
