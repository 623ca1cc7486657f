-- (product, store) pairs with more than one own-page system rewrite.
SELECT product_id, store_id, count(*) AS rewrites, list_sort(list(request_path)) AS request_paths
FROM core_url_rewrite
WHERE is_system = 1 AND category_id IS NULL AND product_id IS NOT NULL
GROUP BY product_id, store_id HAVING count(*) > 1
