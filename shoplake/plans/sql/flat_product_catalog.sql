-- Every product as one typed row for store view 1, attributes found by code.
WITH v AS (
    SELECT 'name' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_varchar v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'name' AND a.backend_type = 'varchar'
    UNION ALL
    SELECT 'url_key' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_varchar v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'url_key' AND a.backend_type = 'varchar'
    UNION ALL
    SELECT 'meta_title' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_varchar v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'meta_title' AND a.backend_type = 'varchar'
    UNION ALL
    SELECT 'description' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_text v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'description' AND a.backend_type = 'text'
    UNION ALL
    SELECT 'short_description' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_text v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'short_description' AND a.backend_type = 'text'
    UNION ALL
    SELECT 'price' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'price' AND a.backend_type = 'decimal'
    UNION ALL
    SELECT 'special_price' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'special_price' AND a.backend_type = 'decimal'
    UNION ALL
    SELECT 'cost' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'cost' AND a.backend_type = 'decimal'
    UNION ALL
    SELECT 'weight' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_decimal v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'weight' AND a.backend_type = 'decimal'
    UNION ALL
    SELECT 'status' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_int v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'status' AND a.backend_type = 'int'
    UNION ALL
    SELECT 'visibility' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_int v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'visibility' AND a.backend_type = 'int'
    UNION ALL
    SELECT 'tax_class_id' AS code, v.entity_id, v.store_id, v.value_id, CAST(v.value AS VARCHAR) AS val
    FROM catalog_product_entity_int v JOIN eav_attribute a ON a.attribute_id = v.attribute_id
    WHERE a.entity_type_id = 4 AND a.attribute_code = 'tax_class_id' AND a.backend_type = 'int'
),
top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, entity_id, store_id ORDER BY value_id DESC) AS rn
        FROM v WHERE store_id IN (0, 1)
    ) WHERE rn = 1
),
res AS (
    SELECT k.code, k.entity_id, CASE WHEN s.entity_id IS NOT NULL THEN s.val ELSE d.val END AS val
    FROM (SELECT DISTINCT code, entity_id FROM top) k
    LEFT JOIN top s ON s.code = k.code AND s.entity_id = k.entity_id AND s.store_id = 1
    LEFT JOIN top d ON d.code = k.code AND d.entity_id = k.entity_id AND d.store_id = 0
)
SELECT p.entity_id, p.sku, p.type_id, p.created_at,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'name') AS VARCHAR) AS name,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'url_key') AS VARCHAR) AS url_key,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'meta_title') AS VARCHAR) AS meta_title,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'description') AS VARCHAR) AS description,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'short_description') AS VARCHAR) AS short_description,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'price') AS DECIMAL(12,4)) AS price,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'special_price') AS DECIMAL(12,4)) AS special_price,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'cost') AS DECIMAL(12,4)) AS cost,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'weight') AS DECIMAL(12,4)) AS weight,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'status') AS INTEGER) AS status,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'visibility') AS INTEGER) AS visibility,
       CAST((SELECT r.val FROM res r WHERE r.entity_id = p.entity_id AND r.code = 'tax_class_id') AS INTEGER) AS tax_class_id
FROM catalog_product_entity p
