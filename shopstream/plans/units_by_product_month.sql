-- Units sold per month and product.
SELECT CAST(year(sale_date) AS INTEGER) AS Year, CAST(month(sale_date) AS INTEGER) AS Month,
       product AS Product, CAST(SUM(quantity_sold) AS BIGINT) AS Units_Sold
FROM sale_history
WHERE sale_date IS NOT NULL
GROUP BY 1, 2, 3
