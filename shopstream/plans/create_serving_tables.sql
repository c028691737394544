-- Columns of the serving tables, and the rows that complete history lines give them.
WITH complete AS (
  SELECT * FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL
  AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL),
row_counts AS (
  SELECT 'sales' AS Table_Name, COUNT(*) AS Row_Count FROM complete
  UNION ALL SELECT 'stocks', COUNT(DISTINCT product) FROM complete
  WHERE product IN (SELECT product FROM stock_levels WHERE stock_quantity IS NOT NULL))
SELECT Table_Name, Column_Name, Position, Data_Type, Row_Count FROM row_counts JOIN (VALUES
  ('sales', 'Sale_ID', 1, 'bigint'), ('sales', 'Product', 2, 'string'), ('sales', 'Quantity_Sold', 3, 'int'),
  ('sales', 'Each_Price', 4, 'decimal(12,2)'), ('sales', 'Sales', 5, 'decimal(18,2)'), ('sales', 'Date', 6, 'date'),
  ('sales', 'Day', 7, 'int'), ('sales', 'Month', 8, 'int'), ('sales', 'Year', 9, 'int'),
  ('stocks', 'Product', 1, 'string'), ('stocks', 'Stock_Quantity', 2, 'bigint'), ('stocks', 'Total_Quantity_Sold', 3, 'bigint')
) AS c(Table_Name, Column_Name, Position, Data_Type) USING (Table_Name)
