-- The last five history rows in sale-time order.
SELECT * FROM sale_history
ORDER BY sale_date DESC NULLS FIRST, sale_id DESC, product DESC, quantity_sold DESC, each_price DESC, sales DESC
LIMIT 5
