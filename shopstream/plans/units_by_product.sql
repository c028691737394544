-- Units per product over complete history rows.
SELECT product AS Product, CAST(SUM(quantity_sold) AS BIGINT) AS Total_Quantity_Sold
FROM sale_history
WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL
GROUP BY 1
