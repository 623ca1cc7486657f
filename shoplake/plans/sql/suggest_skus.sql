-- The catalog SKUs nearest to each unknown line SKU, by comparing every pair.
WITH p AS (SELECT DISTINCT sku FROM catalog_product_entity WHERE sku IS NOT NULL),
u AS (
    SELECT DISTINCT sku FROM (SELECT sku FROM sales_flat_quote_item UNION ALL SELECT sku FROM sales_flat_order_item)
    WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM p)
),
d AS (
    SELECT u.sku, p.sku AS suggested_sku, levenshtein(lower(rtrim(u.sku, ' ')), lower(rtrim(p.sku, ' '))) AS distance FROM u, p
),
n AS (SELECT *, min(distance) OVER (PARTITION BY sku) AS nearest FROM d)
SELECT u.sku, n.suggested_sku, CAST(n.distance AS INT) AS distance
FROM u LEFT JOIN n ON n.sku = u.sku AND n.distance = n.nearest AND n.distance <= 2
