SELECT member_id, has_kid FROM $member_demographics
