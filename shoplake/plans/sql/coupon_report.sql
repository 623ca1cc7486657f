SELECT rule_id, code AS coupon_code, usage_limit, usage_per_customer, times_used, expiration_date,
       CASE WHEN type = 1 THEN 'Specific Coupon' ELSE 'No Coupon' END AS coupon_type
FROM salesrule_coupon
WHERE rule_id = 82
