-- First copies and repeats among non-blank export lines.
WITH nb AS (SELECT * FROM pos_exports WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)),
g AS (SELECT COUNT(*) AS n FROM nb GROUP BY order_id, product, quantity_ordered, price_each, order_date, purchase_address)
SELECT false AS Is_Duplicate, CAST(COUNT(*) AS BIGINT) AS Row_Count FROM g
UNION ALL SELECT true, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM g
