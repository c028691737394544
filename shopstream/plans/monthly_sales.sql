-- Sales per calendar month.
SELECT CAST(year(sale_date) AS INTEGER) AS Year, CAST(month(sale_date) AS INTEGER) AS Month,
       CAST(SUM(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Total_Sales
FROM sale_history
WHERE sale_date IS NOT NULL
GROUP BY 1, 2
