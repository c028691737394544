-- Nulls per column once blank rows are dropped.
WITH nb AS (SELECT * FROM pos_exports WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL))
SELECT 'order_id' AS "Column", CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'product' AS "Column", CAST(COUNT(*) - COUNT(product) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'quantity_ordered' AS "Column", CAST(COUNT(*) - COUNT(quantity_ordered) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'price_each' AS "Column", CAST(COUNT(*) - COUNT(price_each) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'order_date' AS "Column", CAST(COUNT(*) - COUNT(order_date) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'purchase_address' AS "Column", CAST(COUNT(*) - COUNT(purchase_address) AS BIGINT) AS Null_Count FROM nb
UNION ALL
SELECT 'export_file' AS "Column", CAST(COUNT(*) - COUNT(export_file) AS BIGINT) AS Null_Count FROM nb
