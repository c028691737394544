-- Units per stocked product from complete history rows.
WITH stock AS (
  SELECT product AS Product, CAST(MAX(stock_quantity) AS BIGINT) AS Stock_Quantity
  FROM stock_levels WHERE product IS NOT NULL GROUP BY product HAVING MAX(stock_quantity) IS NOT NULL),
units AS (
  SELECT product AS Product, CAST(SUM(quantity_sold) AS BIGINT) AS Total_Quantity_Sold
  FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL GROUP BY product)
SELECT u.Product, s.Stock_Quantity, u.Total_Quantity_Sold FROM units u JOIN stock s USING (Product)
