-- The first five history rows in sale-time order.
SELECT * FROM sale_history
ORDER BY sale_date ASC NULLS LAST, sale_id, product, quantity_sold, each_price, sales
LIMIT 5
