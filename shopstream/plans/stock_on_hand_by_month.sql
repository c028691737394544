-- Opening levels, movements and sales up to the end of each month of 2023 and 2024.
WITH msg AS (
  SELECT topic, "partition", "offset", value, TRY(decode(value)) AS t FROM sale_messages),
typed AS (
  SELECT *, COALESCE(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' END, false) AS obj FROM msg),
fields AS (
  SELECT *,
    CASE WHEN obj THEN json_type(t, '$.Sale_ID') END AS ty_id,
    CASE WHEN obj THEN json_type(t, '$.Product') END AS ty_product,
    CASE WHEN obj THEN json_type(t, '$.Quantity_Sold') END AS ty_qty,
    CASE WHEN obj THEN json_type(t, '$.Each_Price') END AS ty_price,
    CASE WHEN obj THEN json_type(t, '$.Sale_Date') END AS ty_date,
    CASE WHEN obj THEN json_type(t, '$.Sales') END AS ty_sales,
    CASE WHEN obj THEN json_extract_string(t, '$.Sale_ID') END AS s_id,
    CASE WHEN obj THEN json_extract_string(t, '$.Product') END AS s_product,
    CASE WHEN obj THEN json_extract_string(t, '$.Quantity_Sold') END AS s_qty,
    CASE WHEN obj THEN json_extract_string(t, '$.Each_Price') END AS s_price,
    CASE WHEN obj THEN json_extract_string(t, '$.Sale_Date') END AS s_date,
    CASE WHEN obj THEN json_extract_string(t, '$.Sales') END AS s_sales
  FROM typed),
outcomes AS (
  SELECT *, CASE
    WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
    WHEN NOT obj THEN 'malformed'
    WHEN COALESCE(ty_id, 'NULL') = 'NULL' OR COALESCE(ty_product, 'NULL') = 'NULL' OR COALESCE(ty_qty, 'NULL') = 'NULL'
      OR COALESCE(ty_price, 'NULL') = 'NULL' OR COALESCE(ty_date, 'NULL') = 'NULL' OR COALESCE(ty_sales, 'NULL') = 'NULL'
      THEN 'missing'
    WHEN ty_id IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_id AS BIGINT) IS NOT NULL
      AND ty_qty IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_qty AS INTEGER) IS NOT NULL
      AND ty_product = 'VARCHAR'
      AND ty_price IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_price AS DECIMAL(12,2)) IS NOT NULL
      AND ty_sales IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_sales AS DECIMAL(18,2)) IS NOT NULL
      AND ty_date = 'VARCHAR'
      AND regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND TRY_CAST(s_date AS TIMESTAMP) IS NOT NULL
      THEN 'valid'
    ELSE 'bad_value' END AS Outcome
  FROM fields),
live AS (
  SELECT CAST(s_id AS BIGINT) AS Sale_ID, s_product AS Product, CAST(s_qty AS INTEGER) AS Quantity_Sold,
         CAST(s_price AS DECIMAL(12,2)) AS Each_Price, CAST(s_date AS TIMESTAMP) AS Sale_Date,
         CAST(s_sales AS DECIMAL(18,2)) AS Sales
  FROM outcomes WHERE Outcome = 'valid'),
hist AS (SELECT sale_id AS Sale_ID, product AS Product, quantity_sold AS Quantity_Sold, CAST(each_price AS DECIMAL(12,2)) AS Each_Price, sale_date AS Sale_Date, CAST(sales AS DECIMAL(18,2)) AS Sales FROM sale_history WHERE sale_date IS NOT NULL),
alls AS (SELECT * FROM hist UNION ALL SELECT * FROM live),
levels AS (SELECT product, max(stock_quantity) AS level FROM stock_levels WHERE stock_quantity IS NOT NULL GROUP BY 1),
moves AS (
  SELECT DISTINCT * FROM stock_movements
  WHERE movement_id IS NOT NULL AND product IS NOT NULL AND movement_date IS NOT NULL AND units IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS first),
grid AS (SELECT * FROM months, (SELECT product FROM levels UNION SELECT product FROM moves)),
brought AS (
  SELECT first, g.product, COUNT(units) AS moved, COALESCE(SUM(units), 0) AS all_in, COALESCE(SUM(units) FILTER (movement_date >= first), 0) AS month_in
  FROM grid g LEFT JOIN moves m ON m.product = g.product AND m.movement_date < first + INTERVAL 1 MONTH GROUP BY ALL),
sold AS (
  SELECT first, g.product, COALESCE(SUM(Quantity_Sold), 0) AS all_out, COALESCE(SUM(Quantity_Sold) FILTER (Sale_Date >= first), 0) AS month_out
  FROM grid g LEFT JOIN alls a ON a.Product = g.product AND a.Sale_Date < first + INTERVAL 1 MONTH GROUP BY ALL)
SELECT CAST(year(first) AS INTEGER) AS Year, CAST(month(first) AS INTEGER) AS Month, product AS Product, CAST(month_in AS BIGINT) AS Units_In,
       CAST(month_out AS BIGINT) AS Units_Sold, CAST(COALESCE(level, 0) + all_in AS BIGINT) AS Stock_Quantity,
       CAST(COALESCE(level, 0) + all_in - all_out AS BIGINT) AS On_Hand, 10 * all_out >= 9 * (COALESCE(level, 0) + all_in) AS Needs_Refill
FROM brought JOIN sold USING (first, product) LEFT JOIN levels USING (product) WHERE level IS NOT NULL OR moved > 0
