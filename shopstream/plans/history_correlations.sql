-- Pearson correlation of each pair of measures over rows where both are present.
SELECT 'each_price' AS Column_A, 'quantity_sold' AS Column_B, CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(each_price) > 0 AND STDDEV_SAMP(quantity_sold) > 0 THEN CORR(each_price, quantity_sold) END AS Corr FROM sale_history WHERE each_price IS NOT NULL AND quantity_sold IS NOT NULL
UNION ALL
SELECT 'each_price' AS Column_A, 'sales' AS Column_B, CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(each_price) > 0 AND STDDEV_SAMP(sales) > 0 THEN CORR(each_price, sales) END AS Corr FROM sale_history WHERE each_price IS NOT NULL AND sales IS NOT NULL
UNION ALL
SELECT 'quantity_sold' AS Column_A, 'sales' AS Column_B, CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(quantity_sold) > 0 AND STDDEV_SAMP(sales) > 0 THEN CORR(quantity_sold, sales) END AS Corr FROM sale_history WHERE quantity_sold IS NOT NULL AND sales IS NOT NULL
