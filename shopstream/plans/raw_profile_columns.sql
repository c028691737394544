-- Null share, distinct count and extremes per export column.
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
  SELECT 'export_file' AS col, export_file AS val, COUNT(*) AS n FROM pos_exports WHERE export_file IS NOT NULL GROUP BY export_file),
names AS (SELECT * FROM (VALUES ('order_id'), ('product'), ('quantity_ordered'), ('price_each'), ('order_date'), ('purchase_address'), ('export_file')) v(col)),
nulls AS (SELECT 'order_id' AS col, COUNT(*) - COUNT(order_id) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'product' AS col, COUNT(*) - COUNT(product) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'quantity_ordered' AS col, COUNT(*) - COUNT(quantity_ordered) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'price_each' AS col, COUNT(*) - COUNT(price_each) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'order_date' AS col, COUNT(*) - COUNT(order_date) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'purchase_address' AS col, COUNT(*) - COUNT(purchase_address) AS nn, COUNT(*) AS rows FROM pos_exports UNION ALL SELECT 'export_file' AS col, COUNT(*) - COUNT(export_file) AS nn, COUNT(*) AS rows FROM pos_exports),
agg AS (SELECT col, COUNT(*) AS d, MIN(val) AS mn, MAX(val) AS mx FROM vc GROUP BY col)
SELECT names.col AS "Column", CASE WHEN nulls.rows > 0 THEN nulls.nn::DOUBLE / nulls.rows END AS Null_Share,
       CAST(COALESCE(agg.d, 0) AS BIGINT) AS Distinct_Count, agg.mn AS Min, agg.mx AS Max
FROM names JOIN nulls USING (col) LEFT JOIN agg USING (col)
