-- First enabled gallery image of each enabled product: lowest position, NULL first, then value_id.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
),
ranked AS (
    SELECT g.entity_id, g.value_id,
           'https://cdn.example.com/media/catalog/product/full' || g.value AS image_link,
           row_number() OVER (PARTITION BY g.entity_id ORDER BY g.position ASC NULLS FIRST, g.value_id) AS rn
    FROM catalog_product_entity_media_gallery g
    WHERE g.attribute_id = 88 AND g.disabled = 0 AND g.entity_id IN (SELECT entity_id FROM enabled)
)
SELECT entity_id, value_id, image_link FROM ranked WHERE rn = 1
