-- The product feed joined as literally written: names and descriptions by SKU, weights by SKU number.
WITH fp AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
      AND p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 102 AND value <> 1)
),
en AS (
    SELECT p.entity_id, p.sku FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
),
nm AS (SELECT en.sku, v.value AS product_name FROM catalog_product_entity_varchar v JOIN en ON en.entity_id = v.entity_id WHERE v.attribute_id = 71),
dsc AS (SELECT en.sku, v.value AS product_description FROM catalog_product_entity_text v JOIN en ON en.entity_id = v.entity_id WHERE v.attribute_id = 72),
wt AS (
    SELECT TRY_CAST(en.sku AS BIGINT) AS entity_id, v.value AS weight
    FROM catalog_product_entity_decimal v JOIN en ON en.entity_id = v.entity_id
    WHERE v.attribute_id = 80 AND regexp_full_match(en.sku, '[0-9]+')
),
img AS (
    SELECT entity_id, image_link FROM (
        SELECT g.entity_id, 'https://cdn.example.com/media/catalog/product/full' || g.value AS image_link,
               row_number() OVER (PARTITION BY g.entity_id ORDER BY g.position ASC NULLS FIRST, g.value_id) AS rn
        FROM catalog_product_entity_media_gallery g WHERE g.attribute_id = 88 AND g.disabled = 0
    ) WHERE rn = 1
)
SELECT
    fp.entity_id, fp.sku, nm.product_name, dsc.product_description,
    'https://example.com/en_us/' || u.request_path AS full_url,
    left(CAST(pr.final_price AS VARCHAR), length(CAST(pr.final_price AS VARCHAR)) - 2) AS final_price,
    'True' AS product_enabled,
    CASE WHEN st.is_in_stock = 1 THEN 'True' ELSE 'False' END AS availability,
    img.image_link AS full_image_link,
    CAST(wt.weight AS VARCHAR) AS shipping_weight,
    strftime(fp.created_at, '%B %d, %Y %I:%M %p') AS date_created
FROM fp
LEFT JOIN nm ON nm.sku = fp.sku
LEFT JOIN dsc ON dsc.sku = fp.sku
LEFT JOIN wt ON wt.entity_id = fp.entity_id
LEFT JOIN (SELECT product_id, request_path FROM core_url_rewrite
           WHERE store_id = 1 AND is_system = 1 AND category_id IS NULL) u ON u.product_id = fp.entity_id
LEFT JOIN (SELECT entity_id, final_price FROM catalog_product_index_price
           WHERE customer_group_id = 1 AND website_id = 1) pr ON pr.entity_id = fp.entity_id
LEFT JOIN cataloginventory_stock_item st ON st.product_id = fp.entity_id
LEFT JOIN img ON img.entity_id = fp.entity_id
ORDER BY CAST(fp.created_at AS DATE) DESC NULLS LAST
