-- Each month's top five stocked products by units, flagged for refill.
WITH stock AS (
  SELECT product AS Product, CAST(MAX(stock_quantity) AS BIGINT) AS Stock_Quantity
  FROM stock_levels WHERE product IS NOT NULL GROUP BY product HAVING MAX(stock_quantity) IS NOT NULL),
histd AS (SELECT product AS Product, quantity_sold AS Quantity_Sold, sale_date AS Sale_Date FROM sale_history),
m AS (
  SELECT CAST(year(Sale_Date) AS INTEGER) AS Year, CAST(month(Sale_Date) AS INTEGER) AS Month, Product,
         CAST(SUM(Quantity_Sold) AS BIGINT) AS Units_Sold
  FROM histd WHERE Sale_Date IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT m.*, s.Stock_Quantity FROM m JOIN stock s USING (Product)),
r AS (
  SELECT Year, Month, Product, Units_Sold,
         CAST(rank() OVER (PARTITION BY Year, Month ORDER BY Units_Sold DESC) AS INTEGER) AS Rank,
         CAST(SUM(Units_Sold) OVER (PARTITION BY Product ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS Cumulative_Units,
         Stock_Quantity
  FROM j)
SELECT Year, Month, Product, Units_Sold, Rank, Cumulative_Units,
       CAST(Cumulative_Units AS DECIMAL(38,1)) >= 0.9 * Stock_Quantity AS Needs_Refill
FROM r WHERE Rank <= 5
