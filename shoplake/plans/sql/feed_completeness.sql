-- One-row completeness summary of the store-1 product feed.
WITH feed AS (
WITH fp AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
      AND p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 102 AND value <> 1)
),
v AS (
    SELECT 'name' AS code, entity_id, store_id, value_id, value AS sval, CAST(NULL AS DECIMAL(12,4)) AS dval
    FROM catalog_product_entity_varchar WHERE attribute_id = 71
    UNION ALL SELECT 'url_key', entity_id, store_id, value_id, value, NULL FROM catalog_product_entity_varchar WHERE attribute_id = 97
    UNION ALL SELECT 'description', entity_id, store_id, value_id, value, NULL FROM catalog_product_entity_text WHERE attribute_id = 72
    UNION ALL SELECT 'weight', entity_id, store_id, value_id, NULL, value FROM catalog_product_entity_decimal WHERE attribute_id = 80
),
top AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, entity_id, store_id ORDER BY value_id DESC) AS rn
        FROM v WHERE store_id IN (0, 1)
    ) WHERE rn = 1
),
res AS (
    SELECT k.code, k.entity_id,
           CASE WHEN s.entity_id IS NOT NULL THEN s.sval ELSE d.sval END AS sval,
           CASE WHEN s.entity_id IS NOT NULL THEN s.dval ELSE d.dval END AS dval
    FROM (SELECT DISTINCT code, entity_id FROM top) k
    LEFT JOIN top s ON s.code = k.code AND s.entity_id = k.entity_id AND s.store_id = 1
    LEFT JOIN top d ON d.code = k.code AND d.entity_id = k.entity_id AND d.store_id = 0
),
img AS (
    SELECT entity_id, image_link FROM (
        SELECT g.entity_id, 'https://cdn.example.com/media/catalog/product/full' || g.value AS image_link,
               row_number() OVER (PARTITION BY g.entity_id ORDER BY g.position ASC NULLS FIRST, g.value_id) AS rn
        FROM catalog_product_entity_media_gallery g WHERE g.attribute_id = 88 AND g.disabled = 0
    ) WHERE rn = 1
)
SELECT
    fp.entity_id, fp.sku, n.sval AS product_name, ds.sval AS product_description,
    'https://example.com/en_us/' || u.request_path AS full_url,
    left(CAST(pr.final_price AS VARCHAR), length(CAST(pr.final_price AS VARCHAR)) - 2) AS final_price,
    'True' AS product_enabled,
    CASE WHEN st.is_in_stock = 1 THEN 'True' ELSE 'False' END AS availability,
    img.image_link AS full_image_link,
    CAST(w.dval AS VARCHAR) AS shipping_weight,
    strftime(fp.created_at, '%B %d, %Y %I:%M %p') AS date_created
FROM fp
LEFT JOIN res n ON n.entity_id = fp.entity_id AND n.code = 'name'
LEFT JOIN res ds ON ds.entity_id = fp.entity_id AND ds.code = 'description'
LEFT JOIN res w ON w.entity_id = fp.entity_id AND w.code = 'weight'
LEFT JOIN (SELECT product_id, request_path FROM core_url_rewrite
           WHERE store_id = 1 AND is_system = 1 AND category_id IS NULL) u ON u.product_id = fp.entity_id
LEFT JOIN (SELECT entity_id, final_price FROM catalog_product_index_price
           WHERE customer_group_id = 1 AND website_id = 1) pr ON pr.entity_id = fp.entity_id
LEFT JOIN cataloginventory_stock_item st ON st.product_id = fp.entity_id
LEFT JOIN img ON img.entity_id = fp.entity_id
)
SELECT count(*) AS feed_rows, count(DISTINCT entity_id) AS products,
       count(*) FILTER (WHERE product_name IS NULL) AS null_name,
       count(*) FILTER (WHERE product_description IS NULL) AS null_description,
       count(*) FILTER (WHERE full_url IS NULL) AS null_url,
       count(*) FILTER (WHERE final_price IS NULL) AS null_price,
       count(*) FILTER (WHERE full_image_link IS NULL) AS null_image,
       count(*) FILTER (WHERE shipping_weight IS NULL) AS null_weight,
       count(*) FILTER (WHERE availability = 'False') AS out_of_stock
FROM feed
