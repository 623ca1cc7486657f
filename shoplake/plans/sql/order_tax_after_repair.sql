-- Tax of repaired orders before and after adding the new order children.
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
, kids AS (
SELECT
    CAST(qi.new_order_item_id AS BIGINT) AS item_id,
    CAST(p.order_id AS BIGINT) AS order_id,
    CAST(p.item_id AS BIGINT) AS parent_item_id,
    CAST(qi.new_quote_item_id AS BIGINT) AS quote_item_id,
    CAST(p.store_id AS INTEGER) AS store_id,
    CAST(p.created_at AS TIMESTAMP) AS created_at,
    CAST(p.updated_at AS TIMESTAMP) AS updated_at,
    CAST(qi.product_id AS BIGINT) AS product_id,
    CAST(qi.type_id AS VARCHAR) AS product_type,
    CAST(p.product_options AS VARCHAR) AS product_options,
    CAST(coalesce(p.weight, 0) AS DECIMAL(12,4)) AS weight,
    CAST(coalesce(p.is_virtual, 0) AS INTEGER) AS is_virtual,
    CAST(p.sku AS VARCHAR) AS sku,
    CAST(qi.name AS VARCHAR) AS name,
    CAST(NULL AS VARCHAR) AS description,
    CAST(coalesce(p.applied_rule_ids, '') AS VARCHAR) AS applied_rule_ids,
    CAST(NULL AS VARCHAR) AS additional_data,
    CAST(coalesce(p.free_shipping, 0) AS INTEGER) AS free_shipping,
    CAST(p.is_qty_decimal AS INTEGER) AS is_qty_decimal,
    CAST(coalesce(p.no_discount, 0) AS INTEGER) AS no_discount,
    CAST(p.qty_canceled AS DECIMAL(12,4)) AS qty_canceled,
    CAST(p.qty_invoiced AS DECIMAL(12,4)) AS qty_invoiced,
    CAST(p.qty_ordered AS DECIMAL(12,4)) AS qty_ordered,
    CAST(p.qty_refunded AS DECIMAL(12,4)) AS qty_refunded,
    CAST(p.qty_shipped AS DECIMAL(12,4)) AS qty_shipped,
    CAST(NULL AS DECIMAL(12,4)) AS base_cost,
    CAST(0 AS DECIMAL(12,4)) AS price,
    CAST(0 AS DECIMAL(12,4)) AS base_price,
    CAST(0 AS DECIMAL(12,4)) AS original_price,
    CAST(NULL AS DECIMAL(12,4)) AS base_original_price,
    CAST(p.tax_percent AS DECIMAL(12,4)) AS tax_percent,
    CAST(p.tax_amount AS DECIMAL(12,4)) AS tax_amount,
    CAST(p.base_tax_amount AS DECIMAL(12,4)) AS base_tax_amount,
    CAST(p.tax_invoiced AS DECIMAL(12,4)) AS tax_invoiced,
    CAST(p.base_tax_invoiced AS DECIMAL(12,4)) AS base_tax_invoiced,
    CAST(p.discount_percent AS DECIMAL(12,4)) AS discount_percent,
    CAST(0 AS DECIMAL(12,4)) AS discount_amount,
    CAST(0 AS DECIMAL(12,4)) AS base_discount_amount,
    CAST(0 AS DECIMAL(12,4)) AS discount_invoiced,
    CAST(0 AS DECIMAL(12,4)) AS base_discount_invoiced,
    CAST(0 AS DECIMAL(12,4)) AS amount_refunded,
    CAST(0 AS DECIMAL(12,4)) AS base_amount_refunded,
    CAST(0 AS DECIMAL(12,4)) AS row_total,
    CAST(0 AS DECIMAL(12,4)) AS base_row_total,
    CAST(0 AS DECIMAL(12,4)) AS row_invoiced,
    CAST(0 AS DECIMAL(12,4)) AS base_row_invoiced,
    CAST(0 AS DECIMAL(12,4)) AS row_weight,
    CAST(coalesce(p.is_nominal, 0) AS INTEGER) AS is_nominal,
    CAST(0 AS INTEGER) AS is_entitlable
FROM qi JOIN o p ON p.item_id = qi.order_item_id
WHERE qi.new_order_item_id IS NOT NULL
)
SELECT k.order_id, count(*) AS new_children,
       CAST((SELECT coalesce(sum(coalesce(x.tax_amount, 0)), 0) FROM o x WHERE x.order_id = k.order_id) AS DECIMAL(22,4)) AS tax_before,
       CAST((SELECT coalesce(sum(coalesce(x.tax_amount, 0)), 0) FROM o x WHERE x.order_id = k.order_id)
            + sum(coalesce(k.tax_amount, 0)) AS DECIMAL(22,4)) AS tax_after
FROM kids k GROUP BY k.order_id
