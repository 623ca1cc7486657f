-- Products failing the enabled test, the visible test, or both.
SELECT * FROM (
    SELECT p.entity_id,
           EXISTS (SELECT 1 FROM catalog_product_entity_int i
                   WHERE i.entity_id = p.entity_id AND i.attribute_id = 96 AND i.value = 1) AS enabled,
           EXISTS (SELECT 1 FROM catalog_product_entity_int i
                   WHERE i.entity_id = p.entity_id AND i.attribute_id = 102 AND i.value <> 1) AS visible
    FROM catalog_product_entity p
) WHERE NOT (enabled AND visible)
