-- Complete history rows as serving-table rows with calendar columns.
SELECT sale_id AS Sale_ID, product AS Product, quantity_sold AS Quantity_Sold, CAST(each_price AS DECIMAL(12,2)) AS Each_Price,
       CAST(sales AS DECIMAL(18,2)) AS Sales, CAST(sale_date AS DATE) AS Date, CAST(day(sale_date) AS INTEGER) AS Day,
       CAST(month(sale_date) AS INTEGER) AS Month, CAST(year(sale_date) AS INTEGER) AS Year
FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL
