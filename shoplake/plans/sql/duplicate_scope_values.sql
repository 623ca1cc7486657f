-- (entity, attribute, store) triples stored more than once, the newest value_id, and whether values differ.
SELECT 'varchar' AS value_table, entity_id, attribute_id, store_id, count(*) AS rows, max(value_id) AS kept_value_id,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), chr(0) || 'null')) > 1 AS values_differ
FROM catalog_product_entity_varchar GROUP BY entity_id, attribute_id, store_id HAVING count(*) > 1
UNION ALL
SELECT 'text' AS value_table, entity_id, attribute_id, store_id, count(*) AS rows, max(value_id) AS kept_value_id,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), chr(0) || 'null')) > 1 AS values_differ
FROM catalog_product_entity_text GROUP BY entity_id, attribute_id, store_id HAVING count(*) > 1
UNION ALL
SELECT 'decimal' AS value_table, entity_id, attribute_id, store_id, count(*) AS rows, max(value_id) AS kept_value_id,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), chr(0) || 'null')) > 1 AS values_differ
FROM catalog_product_entity_decimal GROUP BY entity_id, attribute_id, store_id HAVING count(*) > 1
UNION ALL
SELECT 'int' AS value_table, entity_id, attribute_id, store_id, count(*) AS rows, max(value_id) AS kept_value_id,
       count(DISTINCT coalesce(CAST(value AS VARCHAR), chr(0) || 'null')) > 1 AS values_differ
FROM catalog_product_entity_int GROUP BY entity_id, attribute_id, store_id HAVING count(*) > 1
