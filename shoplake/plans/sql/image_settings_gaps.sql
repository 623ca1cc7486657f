-- Gallery images of enabled products without settings, with the product's count of usable images.
WITH enabled AS (
    SELECT p.entity_id, p.sku FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT g.value_id, g.entity_id, g.value,
       (SELECT count(*) FROM catalog_product_entity_media_gallery h
        WHERE h.entity_id = g.entity_id AND h.attribute_id = 88 AND h.disabled = 0) AS images_left
FROM catalog_product_entity_media_gallery g
WHERE g.attribute_id = 88 AND g.disabled IS NULL AND g.entity_id IN (SELECT entity_id FROM enabled)
