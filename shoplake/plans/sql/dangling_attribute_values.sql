-- Value and gallery rows naming a product that is not in the product table.
SELECT * FROM (
    SELECT 'varchar' AS value_table, value_id, entity_id FROM catalog_product_entity_varchar
    UNION ALL
    SELECT 'text' AS value_table, value_id, entity_id FROM catalog_product_entity_text
    UNION ALL
    SELECT 'decimal' AS value_table, value_id, entity_id FROM catalog_product_entity_decimal
    UNION ALL
    SELECT 'int' AS value_table, value_id, entity_id FROM catalog_product_entity_int
    UNION ALL
    SELECT 'media_gallery' AS value_table, value_id, entity_id FROM catalog_product_entity_media_gallery
) r WHERE NOT EXISTS (SELECT 1 FROM catalog_product_entity p WHERE p.entity_id = r.entity_id)
