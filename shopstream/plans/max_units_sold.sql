-- The largest per-product unit total.
SELECT CAST(MAX(t) AS BIGINT) AS Max_Total_Quantity_Sold
FROM (SELECT SUM(quantity_sold) AS t FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL GROUP BY product)
