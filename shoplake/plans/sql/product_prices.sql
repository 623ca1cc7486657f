-- Final price of enabled products for customer group 1 on website 1.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT i.entity_id, i.final_price FROM catalog_product_index_price i
WHERE i.customer_group_id = 1 AND i.website_id = 1 AND i.entity_id IN (SELECT entity_id FROM enabled)
