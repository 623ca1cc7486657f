-- Enabled products without any stock row.
WITH enabled AS (
    SELECT p.entity_id, p.sku FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT e.entity_id, e.sku FROM enabled e
WHERE NOT EXISTS (SELECT 1 FROM cataloginventory_stock_item s WHERE s.product_id = e.entity_id)
