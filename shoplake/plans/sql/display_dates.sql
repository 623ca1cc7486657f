-- Creation day and display text of every product.
SELECT entity_id, created_at, CAST(created_at AS DATE) AS created_day,
       strftime(created_at, '%B %d, %Y %I:%M %p') AS date_created
FROM catalog_product_entity
