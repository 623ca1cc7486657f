-- Store-1 own-page system rewrites of enabled products, with the full URL.
WITH enabled AS (
    SELECT p.entity_id, p.sku, p.created_at FROM catalog_product_entity p
    WHERE p.entity_id IN (SELECT entity_id FROM catalog_product_entity_int WHERE attribute_id = 96 AND value = 1)
)
SELECT r.url_rewrite_id, r.product_id AS entity_id, 'https://example.com/en_us/' || r.request_path AS full_url
FROM core_url_rewrite r
WHERE r.store_id = 1 AND r.is_system = 1 AND r.category_id IS NULL
  AND r.product_id IN (SELECT entity_id FROM enabled)
