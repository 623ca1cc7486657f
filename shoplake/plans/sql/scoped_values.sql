-- Varchar values resolved for store 1: the newest store-1 row if any, else the newest store-0 row.
WITH top AS (
    SELECT * FROM (
        SELECT entity_id, attribute_id, store_id, value,
               row_number() OVER (PARTITION BY entity_id, attribute_id, store_id ORDER BY value_id DESC) AS rn
        FROM catalog_product_entity_varchar WHERE store_id IN (0, 1)
    ) WHERE rn = 1
),
own AS (SELECT * FROM top WHERE store_id = 1),
dflt AS (SELECT * FROM top WHERE store_id = 0),
pairs AS (SELECT DISTINCT entity_id, attribute_id FROM top)
SELECT k.entity_id, k.attribute_id,
       CASE WHEN o.entity_id IS NOT NULL THEN o.value ELSE d.value END AS value,
       CAST(CASE WHEN o.entity_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS source_store
FROM pairs k
LEFT JOIN own o ON o.entity_id = k.entity_id AND o.attribute_id = k.attribute_id
LEFT JOIN dflt d ON d.entity_id = k.entity_id AND d.attribute_id = k.attribute_id
