-- SKUs carried by more than one product row.
SELECT sku, count(*) AS products, list_sort(list(entity_id)) AS entity_ids
FROM catalog_product_entity WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
