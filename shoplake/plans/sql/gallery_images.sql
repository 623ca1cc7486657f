-- Enabled (disabled = 0) gallery images of enabled products.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT g.value_id, g.entity_id, g.position,
       'https://cdn.example.com/media/catalog/product/full' || g.value AS image_link
FROM catalog_product_entity_media_gallery g
WHERE g.attribute_id = 88 AND g.disabled = 0 AND g.entity_id IN (SELECT entity_id FROM enabled)
