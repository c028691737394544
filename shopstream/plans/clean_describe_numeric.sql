-- Summary statistics of the cleaned export lines.
WITH clean AS (
  SELECT DISTINCT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM pos_exports
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL
             AND order_date IS NULL AND purchase_address IS NULL)),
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
prepared AS (
  SELECT CAST(order_id AS BIGINT) AS Sale_ID, product AS Product, CAST(quantity_ordered AS INTEGER) AS Quantity_Sold,
         CAST(price_each AS DECIMAL(12,2)) AS Each_Price, parsed_date AS Sale_Date,
         CAST(CAST(quantity_ordered AS INTEGER) * CAST(price_each AS DECIMAL(12,2)) AS DECIMAL(18,2)) AS Sales
  FROM reasoned WHERE Reason IS NULL)
SELECT 'Sale_ID' AS "Column", CAST(COUNT(Sale_ID) AS BIGINT) AS Count, AVG(Sale_ID::DOUBLE) AS Mean, CASE WHEN COUNT(Sale_ID) >= 2 THEN STDDEV_SAMP(Sale_ID::DOUBLE) END AS Std, MIN(Sale_ID)::DOUBLE AS Min, quantile_cont(Sale_ID::DOUBLE, 0.25) AS P25, quantile_cont(Sale_ID::DOUBLE, 0.5) AS P50, quantile_cont(Sale_ID::DOUBLE, 0.75) AS P75, MAX(Sale_ID)::DOUBLE AS Max FROM prepared
UNION ALL
SELECT 'Quantity_Sold' AS "Column", CAST(COUNT(Quantity_Sold) AS BIGINT) AS Count, AVG(Quantity_Sold::DOUBLE) AS Mean, CASE WHEN COUNT(Quantity_Sold) >= 2 THEN STDDEV_SAMP(Quantity_Sold::DOUBLE) END AS Std, MIN(Quantity_Sold)::DOUBLE AS Min, quantile_cont(Quantity_Sold::DOUBLE, 0.25) AS P25, quantile_cont(Quantity_Sold::DOUBLE, 0.5) AS P50, quantile_cont(Quantity_Sold::DOUBLE, 0.75) AS P75, MAX(Quantity_Sold)::DOUBLE AS Max FROM prepared
UNION ALL
SELECT 'Each_Price' AS "Column", CAST(COUNT(Each_Price) AS BIGINT) AS Count, AVG(Each_Price::DOUBLE) AS Mean, CASE WHEN COUNT(Each_Price) >= 2 THEN STDDEV_SAMP(Each_Price::DOUBLE) END AS Std, MIN(Each_Price)::DOUBLE AS Min, quantile_cont(Each_Price::DOUBLE, 0.25) AS P25, quantile_cont(Each_Price::DOUBLE, 0.5) AS P50, quantile_cont(Each_Price::DOUBLE, 0.75) AS P75, MAX(Each_Price)::DOUBLE AS Max FROM prepared
UNION ALL
SELECT 'Sales' AS "Column", CAST(COUNT(Sales) AS BIGINT) AS Count, AVG(Sales::DOUBLE) AS Mean, CASE WHEN COUNT(Sales) >= 2 THEN STDDEV_SAMP(Sales::DOUBLE) END AS Std, MIN(Sales)::DOUBLE AS Min, quantile_cont(Sales::DOUBLE, 0.25) AS P25, quantile_cont(Sales::DOUBLE, 0.5) AS P50, quantile_cont(Sales::DOUBLE, 0.75) AS P75, MAX(Sales)::DOUBLE AS Max FROM prepared
