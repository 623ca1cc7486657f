WITH line AS (
    SELECT DISTINCT item_id, order_id, applied_rule_ids, base_discount_amount FROM sales_flat_order_item
), part AS (
    SELECT item_id, order_id, base_discount_amount, trim(unnest(string_split(applied_rule_ids, ','))) AS id FROM line
), applied AS (
    SELECT DISTINCT item_id, order_id, base_discount_amount, CAST(id AS BIGINT) AS rule_id
    FROM part WHERE regexp_full_match(id, '[0-9]+')
), used AS (
    SELECT rule_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(coalesce(base_discount_amount, 0)) AS discount
    FROM applied GROUP BY rule_id
), coupon AS (
    SELECT rule_id, count(*) AS coupons, sum(times_used) AS coupon_uses
    FROM salesrule_coupon WHERE rule_id IS NOT NULL GROUP BY rule_id
)
SELECT rule_id, coalesce(coupons, 0) AS coupons, CAST(coalesce(coupon_uses, 0) AS BIGINT) AS coupon_uses,
       coalesce(lines, 0) AS lines, coalesce(orders, 0) AS orders, CAST(coalesce(discount, 0) AS DECIMAL(22, 4)) AS discount
FROM used FULL JOIN coupon USING (rule_id)
