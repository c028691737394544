-- Total of every dated history row, money rounded to cents first.
SELECT CAST(COALESCE(SUM(CAST(sales AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS Total_Sales
FROM sale_history
WHERE sale_date IS NOT NULL
