-- First copies and repeats among identical history rows.
WITH g AS (
  SELECT COUNT(*) AS n FROM sale_history
  GROUP BY sale_id, product, quantity_sold, each_price, sale_date, sales)
SELECT false AS Is_Duplicate, CAST(COUNT(*) AS BIGINT) AS Row_Count FROM g
UNION ALL
SELECT true, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM g
