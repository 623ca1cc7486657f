-- Stock flag rows of enabled products; NULL when a product has none.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT e.entity_id, s.is_in_stock FROM enabled e
LEFT JOIN cataloginventory_stock_item s ON s.product_id = e.entity_id
