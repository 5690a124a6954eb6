SELECT member_id, bought_adult, bought_kids FROM $shopper_segment
