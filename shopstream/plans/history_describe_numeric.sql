-- Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.
SELECT 'sale_id' AS "Column", CAST(COUNT(sale_id) AS BIGINT) AS Count, AVG(sale_id::DOUBLE) AS Mean, CASE WHEN COUNT(sale_id) >= 2 THEN STDDEV_SAMP(sale_id::DOUBLE) END AS Std, MIN(sale_id)::DOUBLE AS Min, quantile_cont(sale_id::DOUBLE, 0.25) AS P25, quantile_cont(sale_id::DOUBLE, 0.5) AS P50, quantile_cont(sale_id::DOUBLE, 0.75) AS P75, MAX(sale_id)::DOUBLE AS Max FROM sale_history
UNION ALL
SELECT 'quantity_sold' AS "Column", CAST(COUNT(quantity_sold) AS BIGINT) AS Count, AVG(quantity_sold::DOUBLE) AS Mean, CASE WHEN COUNT(quantity_sold) >= 2 THEN STDDEV_SAMP(quantity_sold::DOUBLE) END AS Std, MIN(quantity_sold)::DOUBLE AS Min, quantile_cont(quantity_sold::DOUBLE, 0.25) AS P25, quantile_cont(quantity_sold::DOUBLE, 0.5) AS P50, quantile_cont(quantity_sold::DOUBLE, 0.75) AS P75, MAX(quantity_sold)::DOUBLE AS Max FROM sale_history
UNION ALL
SELECT 'each_price' AS "Column", CAST(COUNT(each_price) AS BIGINT) AS Count, AVG(each_price::DOUBLE) AS Mean, CASE WHEN COUNT(each_price) >= 2 THEN STDDEV_SAMP(each_price::DOUBLE) END AS Std, MIN(each_price)::DOUBLE AS Min, quantile_cont(each_price::DOUBLE, 0.25) AS P25, quantile_cont(each_price::DOUBLE, 0.5) AS P50, quantile_cont(each_price::DOUBLE, 0.75) AS P75, MAX(each_price)::DOUBLE AS Max FROM sale_history
UNION ALL
SELECT 'sales' AS "Column", CAST(COUNT(sales) AS BIGINT) AS Count, AVG(sales::DOUBLE) AS Mean, CASE WHEN COUNT(sales) >= 2 THEN STDDEV_SAMP(sales::DOUBLE) END AS Std, MIN(sales)::DOUBLE AS Min, quantile_cont(sales::DOUBLE, 0.25) AS P25, quantile_cont(sales::DOUBLE, 0.5) AS P50, quantile_cont(sales::DOUBLE, 0.75) AS P75, MAX(sales)::DOUBLE AS Max FROM sale_history
