-- Enabled products without a price index row for group 1 on website 1.
WITH enabled AS (
    SELECT p.entity_id, p.sku FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT e.entity_id, (SELECT count(*) FROM catalog_product_index_price i WHERE i.entity_id = e.entity_id) AS other_rows
FROM enabled e
WHERE NOT EXISTS (SELECT 1 FROM catalog_product_index_price i
                  WHERE i.entity_id = e.entity_id AND i.customer_group_id = 1 AND i.website_id = 1)
