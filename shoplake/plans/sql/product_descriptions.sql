-- Store-1 description (attribute 72) of every enabled product having a store-0 or store-1 row.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
),
top AS (
    SELECT * FROM (
        SELECT entity_id, store_id, value,
               row_number() OVER (PARTITION BY entity_id, store_id ORDER BY value_id DESC) AS rn
        FROM catalog_product_entity_text WHERE attribute_id = 72 AND store_id IN (0, 1)
    ) WHERE rn = 1
)
SELECT e.entity_id, e.sku,
       CASE WHEN s.entity_id IS NOT NULL THEN s.value ELSE d.value END AS description
FROM enabled e
LEFT JOIN (SELECT * FROM top WHERE store_id = 1) s ON s.entity_id = e.entity_id
LEFT JOIN (SELECT * FROM top WHERE store_id = 0) d ON d.entity_id = e.entity_id
WHERE s.entity_id IS NOT NULL OR d.entity_id IS NOT NULL
