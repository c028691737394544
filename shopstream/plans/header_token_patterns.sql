-- Rows per pattern of cells holding a header name, after blank and repeated rows are dropped.
WITH nb AS (SELECT * FROM pos_exports WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)),
d AS (SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM nb)
SELECT COALESCE(order_id IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS order_id, COALESCE(product IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS product, COALESCE(quantity_ordered IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS quantity_ordered, COALESCE(price_each IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS price_each, COALESCE(order_date IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS order_date, COALESCE(purchase_address IN ('Order ID', 'Product', 'Quantity Ordered', 'Price Each', 'Order Date', 'Purchase Address'), false) AS purchase_address, CAST(COUNT(*) AS BIGINT) AS Row_Count
FROM d GROUP BY ALL
