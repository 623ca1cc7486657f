-- Products lacking a store-0 row of name, description, price or special_price, listing the missing codes.
SELECT * FROM (
    SELECT p.entity_id, p.sku, concat_ws(',',
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM catalog_product_entity_varchar v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
            WHERE a.entity_type_id = 4 AND a.attribute_code = 'name' AND v.entity_id = p.entity_id AND v.store_id = 0
        ) THEN 'name' END,
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM catalog_product_entity_text v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
            WHERE a.entity_type_id = 4 AND a.attribute_code = 'description' AND v.entity_id = p.entity_id AND v.store_id = 0
        ) THEN 'description' END,
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
            WHERE a.entity_type_id = 4 AND a.attribute_code = 'price' AND v.entity_id = p.entity_id AND v.store_id = 0
        ) THEN 'price' END,
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
            WHERE a.entity_type_id = 4 AND a.attribute_code = 'special_price' AND v.entity_id = p.entity_id AND v.store_id = 0
        ) THEN 'special_price' END) AS missing
    FROM catalog_product_entity p
) WHERE missing <> ''
