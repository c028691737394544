-- The ten products with the highest revenue, ties by product.
WITH t AS (
  SELECT product AS Product, CAST(SUM(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Total_Sales
  FROM sale_history WHERE sale_date IS NOT NULL GROUP BY 1)
SELECT Product, Total_Sales,
       CAST(row_number() OVER (ORDER BY Total_Sales DESC, Product) AS INTEGER) AS Position
FROM t
QUALIFY Position <= 10
