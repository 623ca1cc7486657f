-- Scope ids in use that no longer exist after the reserved-id reset; a refused reset changes nothing.
WITH given AS (SELECT DISTINCT * FROM scope_row),
reset AS (
  SELECT table_name, id, CASE WHEN (table_name, lower(rtrim(label, ' '))) IN (
    ('core_store', 'admin'), ('core_store_group', 'default'), ('core_website', 'admin'), ('customer_group', 'not logged in')
  ) THEN 0 ELSE id END AS new_id
  FROM given
),
refused AS (SELECT table_name FROM reset WHERE new_id = 0 GROUP BY table_name HAVING count(*) > 1),
scope AS (SELECT table_name AS target, CASE WHEN (SELECT count(*) FROM refused) > 0 THEN id ELSE new_id END AS id FROM reset),
used AS (
  SELECT table_name, 'website_id' AS column_name, 'core_website' AS target, website_id AS missing_id FROM given
  UNION ALL SELECT table_name, 'group_id' AS column_name, 'core_store_group' AS target, group_id AS missing_id FROM given
  UNION ALL SELECT table_name, 'default_group_id' AS column_name, 'core_store_group' AS target, default_group_id AS missing_id FROM given
  UNION ALL SELECT table_name, 'default_store_id' AS column_name, 'core_store' AS target, default_store_id AS missing_id FROM given
  UNION ALL SELECT 'sales_flat_order', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM sales_flat_order)
  UNION ALL SELECT 'sales_flat_order', 'customer_group_id', 'customer_group', customer_group_id FROM (SELECT DISTINCT * FROM sales_flat_order)
  UNION ALL SELECT 'sales_flat_order_item', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM sales_flat_order_item)
  UNION ALL SELECT 'sales_flat_quote_item', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM sales_flat_quote_item)
  UNION ALL SELECT 'core_url_rewrite', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM core_url_rewrite)
  UNION ALL SELECT 'catalog_product_index_price', 'customer_group_id', 'customer_group', customer_group_id FROM (SELECT DISTINCT * FROM catalog_product_index_price)
  UNION ALL SELECT 'catalog_product_index_price', 'website_id', 'core_website', website_id FROM (SELECT DISTINCT * FROM catalog_product_index_price)
  UNION ALL SELECT 'catalog_product_entity_varchar', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM catalog_product_entity_varchar)
  UNION ALL SELECT 'catalog_product_entity_text', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM catalog_product_entity_text)
  UNION ALL SELECT 'catalog_product_entity_decimal', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM catalog_product_entity_decimal)
  UNION ALL SELECT 'catalog_product_entity_int', 'store_id', 'core_store', store_id FROM (SELECT DISTINCT * FROM catalog_product_entity_int)
)
SELECT table_name, column_name, CAST(missing_id AS BIGINT) AS missing_id, count(*) AS "rows"
FROM used
WHERE missing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM scope WHERE scope.target = used.target AND scope.id = used.missing_id)
GROUP BY ALL
