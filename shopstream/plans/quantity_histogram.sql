-- Ten equal-width bins of units per line.
WITH e AS (SELECT MIN(quantity_sold) AS lo, MAX(quantity_sold) AS hi FROM sale_history),
b AS (
  SELECT CASE WHEN e.hi = e.lo THEN 1
              ELSE LEAST(CAST(FLOOR(10 * (quantity_sold - e.lo) / (e.hi - e.lo)) AS INTEGER) + 1, 10) END AS Bin,
         e.lo, e.hi
  FROM sale_history, e WHERE quantity_sold IS NOT NULL)
SELECT CAST(Bin AS INTEGER) AS Bin, lo + (Bin - 1) * (hi - lo) / 10.0 AS Low, lo + Bin * (hi - lo) / 10.0 AS High,
       CAST(COUNT(*) AS BIGINT) AS Row_Count
FROM b GROUP BY Bin, lo, hi
