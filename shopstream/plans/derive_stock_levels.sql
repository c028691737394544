-- Every sold product at the best seller's total rounded up to a multiple of 1000.
WITH u AS (SELECT product, SUM(quantity_sold) AS t FROM sale_history WHERE sale_id IS NOT NULL AND product IS NOT NULL AND quantity_sold IS NOT NULL AND each_price IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL GROUP BY product)
SELECT product AS Product, (SELECT CAST(CEIL(MAX(t) / 1000.0) * 1000 AS BIGINT) FROM u) AS Stock_Quantity
FROM u
