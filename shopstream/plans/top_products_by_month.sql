-- Highest-revenue products of each month, ties kept.
WITH t AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS Year, CAST(month(sale_date) AS INTEGER) AS Month,
         product AS Product, CAST(SUM(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Total_Sales
  FROM sale_history WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT Year, Month, Product, Total_Sales,
       CAST(rank() OVER (PARTITION BY Year, Month ORDER BY Total_Sales DESC) AS INTEGER) AS Rank
FROM t
QUALIFY Rank <= 1
