-- Store-1 attribute sheet: products with a default row of all four codes, store rows overriding.
WITH ids AS (
    SELECT attribute_code, attribute_id FROM eav_attribute
    WHERE entity_type_id = 4 AND attribute_code IN ('name', 'description', 'price', 'special_price')
),
v AS (
    SELECT 'name' AS code, entity_id, store_id, value_id, value AS sval, CAST(NULL AS DECIMAL(12,4)) AS dval
    FROM catalog_product_entity_varchar WHERE attribute_id = (SELECT attribute_id FROM ids WHERE attribute_code = 'name')
    UNION ALL
    SELECT 'description', entity_id, store_id, value_id, value, NULL
    FROM catalog_product_entity_text WHERE attribute_id = (SELECT attribute_id FROM ids WHERE attribute_code = 'description')
    UNION ALL
    SELECT 'price', entity_id, store_id, value_id, NULL, value
    FROM catalog_product_entity_decimal WHERE attribute_id = (SELECT attribute_id FROM ids WHERE attribute_code = 'price')
    UNION ALL
    SELECT 'special_price', entity_id, store_id, value_id, NULL, value
    FROM catalog_product_entity_decimal WHERE attribute_id = (SELECT attribute_id FROM ids WHERE attribute_code = 'special_price')
),
top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, entity_id, store_id ORDER BY value_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
res AS (
    SELECT d.code, d.entity_id, s.store_id AS s_store,
           CASE WHEN s.entity_id IS NOT NULL THEN s.sval ELSE d.sval END AS sval,
           CASE WHEN s.entity_id IS NOT NULL THEN s.dval ELSE d.dval END AS dval,
           s.sval AS s_sval
    FROM (SELECT * FROM top WHERE store_id = 0) d
    LEFT JOIN (SELECT * FROM top WHERE store_id = 1) s ON s.code = d.code AND s.entity_id = d.entity_id
)
SELECT p.sku, n.sval AS name, ds.sval AS description, pr.dval AS price, sp.dval AS special_price
FROM catalog_product_entity p
JOIN res n ON n.entity_id = p.entity_id AND n.code = 'name'
JOIN res ds ON ds.entity_id = p.entity_id AND ds.code = 'description'
JOIN res pr ON pr.entity_id = p.entity_id AND pr.code = 'price'
JOIN res sp ON sp.entity_id = p.entity_id AND sp.code = 'special_price'
