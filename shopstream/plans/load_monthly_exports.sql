-- What each export file brought; a line counts for the first file that has it.
WITH clean AS (
  SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, min(export_file) AS export_file FROM pos_exports
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)
  GROUP BY ALL),
checked AS (
  SELECT *, COALESCE(CASE WHEN regexp_full_match(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$') THEN CASE WHEN TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INTEGER) <= 59 AND 0 <= 59 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', (CASE WHEN length(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3)) = 2 THEN 2000 + TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER) ELSE TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER) END), TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INTEGER), 0) AS TIMESTAMP) END END, CASE WHEN regexp_full_match(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$') THEN CASE WHEN TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 4) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 5) AS INTEGER) <= 59 AND TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 6) AS INTEGER) <= 59 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 3) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 4) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 5) AS INTEGER), TRY_CAST(regexp_extract(order_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 6) AS INTEGER)) AS TIMESTAMP) END END) AS parsed_date FROM clean
  WHERE order_id IS DISTINCT FROM 'Order ID'),
reasoned AS (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'order_id_missing'
    WHEN NOT regexp_full_match(order_id, '[0-9]+') OR TRY_CAST(order_id AS BIGINT) IS NULL THEN 'order_id_invalid'
    WHEN product IS NULL THEN 'product_missing'
    WHEN quantity_ordered IS NULL THEN 'quantity_ordered_missing'
    WHEN NOT regexp_full_match(quantity_ordered, '[0-9]+') OR TRY_CAST(quantity_ordered AS INTEGER) IS NULL THEN 'quantity_ordered_invalid'
    WHEN price_each IS NULL THEN 'price_each_missing'
    WHEN NOT regexp_full_match(price_each, '[0-9]+(\.[0-9]{1,2})?') OR TRY_CAST(price_each AS DECIMAL(12,2)) IS NULL THEN 'price_each_invalid'
    WHEN order_date IS NULL THEN 'order_date_missing'
    WHEN parsed_date IS NULL THEN 'order_date_invalid'
  END AS Reason FROM checked),
read AS (
  SELECT export_file, COUNT(*) AS Rows_Read,
         COUNT(*) FILTER (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
                          AND order_date IS NULL AND purchase_address IS NULL) AS Blank_Rows,
         COUNT(*) FILTER (order_id = 'Order ID') AS Header_Rows
  FROM pos_exports GROUP BY 1),
brought AS (
  SELECT export_file, COUNT(Reason) AS Rejected_Rows, COUNT(*) - COUNT(Reason) AS Added_Rows,
         SUM(CASE WHEN Reason IS NULL THEN CAST(quantity_ordered AS INTEGER) * CAST(price_each AS DECIMAL(12,2)) END) AS Added_Sales
  FROM reasoned GROUP BY 1),
both_sides AS (
  SELECT export_file, Rows_Read, Blank_Rows, Header_Rows, COALESCE(Rejected_Rows, 0) AS Rejected_Rows,
         COALESCE(Added_Rows, 0) AS Added_Rows, CAST(COALESCE(Added_Sales, 0) AS DECIMAL(18,2)) AS Added_Sales
  FROM read LEFT JOIN brought USING (export_file))
SELECT export_file, Rows_Read, Blank_Rows, Header_Rows, Rows_Read - Blank_Rows - Header_Rows - Rejected_Rows - Added_Rows AS Repeated_Rows,
       Rejected_Rows, Added_Rows, Added_Sales FROM both_sides
