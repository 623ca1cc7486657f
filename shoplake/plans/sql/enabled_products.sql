-- Products with a status row equal to 1 in any store.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT entity_id FROM enabled
