-- Final price of group 1, website 1 written with four decimals and cut to two.
SELECT entity_id, final_price,
       left(CAST(final_price AS VARCHAR), length(CAST(final_price AS VARCHAR)) - 2) AS price_text
FROM catalog_product_index_price WHERE customer_group_id = 1 AND website_id = 1
