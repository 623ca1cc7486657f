-- Folded SKUs (trailing spaces removed, lower-cased) shared by several exact spellings.
SELECT lower(rtrim(sku, ' ')) AS sku_folded, count(DISTINCT sku) AS spellings, count(*) AS products
FROM catalog_product_entity WHERE sku IS NOT NULL
GROUP BY lower(rtrim(sku, ' ')) HAVING count(DISTINCT sku) > 1
