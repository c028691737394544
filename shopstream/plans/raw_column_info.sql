-- Type and non-null count per export column.
SELECT 'order_id' AS "Column", 'string' AS Type, CAST(COUNT(order_id) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'product' AS "Column", 'string' AS Type, CAST(COUNT(product) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'quantity_ordered' AS "Column", 'string' AS Type, CAST(COUNT(quantity_ordered) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'price_each' AS "Column", 'string' AS Type, CAST(COUNT(price_each) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'order_date' AS "Column", 'string' AS Type, CAST(COUNT(order_date) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'purchase_address' AS "Column", 'string' AS Type, CAST(COUNT(purchase_address) AS BIGINT) AS Non_Null_Count FROM pos_exports
UNION ALL
SELECT 'export_file' AS "Column", 'string' AS Type, CAST(COUNT(export_file) AS BIGINT) AS Non_Null_Count FROM pos_exports
