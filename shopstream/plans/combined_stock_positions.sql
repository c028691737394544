-- Units per stocked product over complete history rows and valid messages.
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
stock AS (
  SELECT product AS Product, CAST(MAX(stock_quantity) AS BIGINT) AS Stock_Quantity
  FROM stock_levels WHERE product IS NOT NULL GROUP BY product HAVING MAX(stock_quantity) IS NOT NULL),
units AS (SELECT Product, CAST(SUM(Quantity_Sold) AS BIGINT) AS Total_Quantity_Sold FROM (SELECT product AS Product, quantity_sold AS Quantity_Sold FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL UNION ALL SELECT Product, Quantity_Sold FROM live) GROUP BY Product)
SELECT u.Product, s.Stock_Quantity, u.Total_Quantity_Sold FROM units u JOIN stock s USING (Product)
