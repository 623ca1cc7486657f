-- References changed when the reserved rows move to id 0: one row for each table, column and old id.
WITH s AS (SELECT DISTINCT * FROM scope_row),
moving AS (
    SELECT s.*, (table_name IN ('core_store', 'core_website') AND lower(rtrim(label, ' ')) = 'admin')
             OR (table_name = 'core_store_group' AND lower(rtrim(label, ' ')) = 'default')
             OR (table_name = 'customer_group' AND lower(rtrim(label, ' ')) = 'not logged in') AS reserved
    FROM s
),
old AS (
    SELECT table_name AS target, id FROM moving
    WHERE reserved AND id <> 0
      AND NOT EXISTS (SELECT 1 FROM moving WHERE reserved OR id = 0 GROUP BY table_name HAVING count(*) > 1)
),
refs AS (
    SELECT s.table_name, 'website_id' AS column_name, s.website_id AS old_id, count(*) AS rows FROM s JOIN old ON target = 'core_website' AND old.id = s.website_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT s.table_name, 'group_id' AS column_name, s.group_id AS old_id, count(*) AS rows FROM s JOIN old ON target = 'core_store_group' AND old.id = s.group_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT s.table_name, 'default_group_id' AS column_name, s.default_group_id AS old_id, count(*) AS rows FROM s JOIN old ON target = 'core_store_group' AND old.id = s.default_group_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT s.table_name, 'default_store_id' AS column_name, s.default_store_id AS old_id, count(*) AS rows FROM s JOIN old ON target = 'core_store' AND old.id = s.default_store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'sales_flat_order', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM sales_flat_order) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'sales_flat_order', 'customer_group_id', CAST(x.customer_group_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM sales_flat_order) x JOIN old ON target = 'customer_group' AND old.id = x.customer_group_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'sales_flat_order_item', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM sales_flat_order_item) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'sales_flat_quote_item', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM sales_flat_quote_item) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'core_url_rewrite', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM core_url_rewrite) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_index_price', 'website_id', CAST(x.website_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_index_price) x JOIN old ON target = 'core_website' AND old.id = x.website_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_index_price', 'customer_group_id', CAST(x.customer_group_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_index_price) x JOIN old ON target = 'customer_group' AND old.id = x.customer_group_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_entity_varchar', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_entity_varchar) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_entity_text', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_entity_text) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_entity_decimal', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_entity_decimal) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'catalog_product_entity_int', 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM catalog_product_entity_int) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
    UNION ALL
    SELECT x.table_name, 'store_id', CAST(x.store_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM log_row) x JOIN old ON target = 'core_store' AND old.id = x.store_id GROUP BY 1, 2, 3
)
SELECT * FROM refs
