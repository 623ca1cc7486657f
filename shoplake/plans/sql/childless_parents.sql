-- Configurable lines no line names as parent, and whether the SKU test flags them.
WITH q AS (SELECT DISTINCT * FROM sales_flat_quote_item),
o AS (SELECT DISTINCT * FROM sales_flat_order_item),
qo AS (
    SELECT x.* FROM q x
    WHERE x.product_type = 'configurable' AND x.sku IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM q y WHERE y.quote_id = x.quote_id AND y.sku = x.sku AND y.item_id <> x.item_id)
),
oo AS (
    SELECT x.* FROM o x
    WHERE x.product_type = 'configurable' AND x.sku IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM o y WHERE y.order_id = x.order_id AND y.sku = x.sku AND y.item_id <> x.item_id)
),
qk AS (SELECT DISTINCT item_id, quote_id FROM q),
oq AS (
    SELECT a.order_id, k.quote_id, m.via_item_id
    FROM (SELECT DISTINCT order_id FROM oo) a
    LEFT JOIN (SELECT x.order_id, min(x.item_id) AS via_item_id FROM oo x
               WHERE x.quote_item_id IN (SELECT item_id FROM qk) GROUP BY x.order_id) m ON m.order_id = a.order_id
    LEFT JOIN oo v ON v.item_id = m.via_item_id
    LEFT JOIN qk k ON k.item_id = v.quote_item_id
),
rq AS (SELECT quote_id, min(order_id) AS order_id FROM oq WHERE quote_id IS NOT NULL GROUP BY quote_id),
pr AS (
    SELECT x.item_id AS quote_item_id, x.quote_id, rq.order_id,
           (SELECT min(y.item_id) FROM oo y WHERE y.order_id = rq.order_id AND y.quote_item_id = x.item_id) AS order_item_id,
           x.sku
    FROM qo x JOIN rq ON rq.quote_id = x.quote_id
),
pk AS (SELECT sku AS sku_key, min(entity_id) AS product_id FROM catalog_product_entity WHERE sku IS NOT NULL GROUP BY sku),
pn AS (
    SELECT entity_id, value AS name FROM (
        SELECT entity_id, value, row_number() OVER (PARTITION BY entity_id ORDER BY store_id, value_id DESC) AS rn
        FROM catalog_product_entity_varchar WHERE attribute_id = 71
    ) WHERE rn = 1
),
cat AS (
    SELECT pk.sku_key, pk.product_id, p.type_id, pn.name
    FROM pk JOIN catalog_product_entity p ON p.entity_id = pk.product_id LEFT JOIN pn ON pn.entity_id = pk.product_id
),
qa AS (
    SELECT pr.order_id, pr.quote_id, pr.quote_item_id, pr.order_item_id, c.product_id, c.type_id, c.name,
           CASE WHEN c.product_id IS NULL THEN 'no_product'
                WHEN pr.order_item_id IS NOT NULL THEN 'repaired' ELSE 'quote_only' END AS status
    FROM pr LEFT JOIN cat c ON c.sku_key = pr.sku
),
qi AS (
    SELECT qa.*,
           CASE WHEN status IN ('repaired', 'quote_only') THEN
               (SELECT max(item_id) FROM sales_flat_quote_item)
               + row_number() OVER (PARTITION BY status IN ('repaired', 'quote_only') ORDER BY quote_item_id) END AS new_quote_item_id,
           CASE WHEN status = 'repaired' THEN
               (SELECT max(item_id) FROM sales_flat_order_item)
               + row_number() OVER (PARTITION BY status = 'repaired' ORDER BY quote_item_id) END AS new_order_item_id
    FROM qa
),
oa AS (
    SELECT y.order_id, oq.quote_id, CAST(NULL AS BIGINT) AS quote_item_id, y.item_id AS order_item_id,
           CAST(NULL AS BIGINT) AS new_quote_item_id, CAST(NULL AS BIGINT) AS new_order_item_id,
           CASE WHEN y.quote_item_id IN (SELECT item_id FROM qk) THEN 'order_only' ELSE 'no_quote' END AS status
    FROM oo y LEFT JOIN oq ON oq.order_id = y.order_id
    WHERE y.item_id NOT IN (SELECT order_item_id FROM pr WHERE order_item_id IS NOT NULL)
),
audit AS (
    SELECT order_id, quote_id, quote_item_id, order_item_id, new_quote_item_id, new_order_item_id, status FROM qi
    UNION ALL
    SELECT order_id, quote_id, quote_item_id, order_item_id, new_quote_item_id, new_order_item_id, status FROM oa
)
SELECT 'quote' AS side, x.item_id, x.quote_id AS doc_id, x.sku, x.item_id IN (SELECT item_id FROM qo) AS flagged
FROM q x WHERE x.product_type = 'configurable'
  AND NOT EXISTS (SELECT 1 FROM q c WHERE c.parent_item_id = x.item_id)
UNION ALL
SELECT 'order', x.item_id, x.order_id, x.sku, x.item_id IN (SELECT item_id FROM oo)
FROM o x WHERE x.product_type = 'configurable'
  AND NOT EXISTS (SELECT 1 FROM o c WHERE c.parent_item_id = x.item_id)
