-- Every copy after the first of identical non-blank export lines.
WITH nb AS (SELECT * FROM pos_exports WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)),
g AS (SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, COUNT(*) AS n FROM nb GROUP BY ALL HAVING COUNT(*) > 1)
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address FROM g, range(1, g.n) r(i)
