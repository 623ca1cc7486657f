-- Override rows, NULL overrides and distinct products per value table, attribute and store view.
WITH rows AS (
    SELECT 'varchar' AS value_table, attribute_id, store_id, entity_id, value IS NULL AS is_null FROM catalog_product_entity_varchar WHERE store_id <> 0
    UNION ALL
    SELECT 'text' AS value_table, attribute_id, store_id, entity_id, value IS NULL AS is_null FROM catalog_product_entity_text WHERE store_id <> 0
    UNION ALL
    SELECT 'decimal' AS value_table, attribute_id, store_id, entity_id, value IS NULL AS is_null FROM catalog_product_entity_decimal WHERE store_id <> 0
    UNION ALL
    SELECT 'int' AS value_table, attribute_id, store_id, entity_id, value IS NULL AS is_null FROM catalog_product_entity_int WHERE store_id <> 0
)
SELECT r.value_table, r.attribute_id, a.attribute_code, r.store_id, count(*) AS rows,
       count(*) FILTER (WHERE r.is_null) AS null_values, count(DISTINCT r.entity_id) AS entities
FROM rows r LEFT JOIN eav_attribute a ON a.attribute_id = r.attribute_id
GROUP BY r.value_table, r.attribute_id, a.attribute_code, r.store_id
