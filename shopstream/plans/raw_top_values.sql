-- The five most frequent values of every export column.
WITH vc AS (
  SELECT 'order_id' AS col, order_id AS val, COUNT(*) AS n FROM pos_exports WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL
  SELECT 'product' AS col, product AS val, COUNT(*) AS n FROM pos_exports WHERE product IS NOT NULL GROUP BY product
  UNION ALL
  SELECT 'quantity_ordered' AS col, quantity_ordered AS val, COUNT(*) AS n FROM pos_exports WHERE quantity_ordered IS NOT NULL GROUP BY quantity_ordered
  UNION ALL
  SELECT 'price_each' AS col, price_each AS val, COUNT(*) AS n FROM pos_exports WHERE price_each IS NOT NULL GROUP BY price_each
  UNION ALL
  SELECT 'order_date' AS col, order_date AS val, COUNT(*) AS n FROM pos_exports WHERE order_date IS NOT NULL GROUP BY order_date
  UNION ALL
  SELECT 'purchase_address' AS col, purchase_address AS val, COUNT(*) AS n FROM pos_exports WHERE purchase_address IS NOT NULL GROUP BY purchase_address
  UNION ALL
  SELECT 'export_file' AS col, export_file AS val, COUNT(*) AS n FROM pos_exports WHERE export_file IS NOT NULL GROUP BY export_file)
SELECT col AS "Column", val AS Value, CAST(n AS BIGINT) AS Row_Count,
       CAST(row_number() OVER (PARTITION BY col ORDER BY n DESC, val) AS INTEGER) AS Rank
FROM vc QUALIFY Rank <= 5
