-- Revenue per exact product string.
SELECT product AS Product, CAST(SUM(CAST(sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Total_Sales
FROM sale_history
WHERE sale_date IS NOT NULL
GROUP BY 1
