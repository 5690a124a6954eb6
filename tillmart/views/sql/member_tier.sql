SELECT order_id, member_id, sku_id, tier FROM $member_profile
