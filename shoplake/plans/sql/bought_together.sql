-- The five products that share most orders with each product.
WITH b AS (
    SELECT DISTINCT order_id, product_id FROM sales_flat_order_item
    WHERE parent_item_id IS NULL AND product_id IS NOT NULL AND order_id IS NOT NULL
),
p AS (
    SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders
    FROM b x JOIN b y ON y.order_id = x.order_id AND y.product_id <> x.product_id
    GROUP BY x.product_id, y.product_id
)
SELECT product_id, companion_id, orders, CAST(r AS INT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS r FROM p)
WHERE r <= 5
