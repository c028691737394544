-- Total sales of March 2024.
SELECT CAST(2024 AS INTEGER) AS Year, CAST(3 AS INTEGER) AS Month,
       CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS Total_Sales
FROM sale_history
WHERE sale_date IS NOT NULL AND year(sale_date) = 2024 AND month(sale_date) = 3
