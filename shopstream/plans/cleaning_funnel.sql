-- Rows as read and after each cleaning step.
WITH nb AS (SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM pos_exports WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL
                   AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)),
d AS (SELECT DISTINCT * FROM nb)
SELECT 'read' AS Stage, CAST(COUNT(*) AS BIGINT) AS Row_Count FROM pos_exports
UNION ALL SELECT 'without_blank', CAST(COUNT(*) AS BIGINT) FROM nb
UNION ALL SELECT 'without_duplicates', CAST(COUNT(*) AS BIGINT) FROM d
UNION ALL SELECT 'without_headers', CAST(COUNT(*) AS BIGINT) FROM d WHERE order_id IS DISTINCT FROM 'Order ID'
