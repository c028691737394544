-- Twenty equal-width bins of unit prices at cents.
WITH p AS (SELECT CAST(CAST(each_price AS DECIMAL(12,2)) * 100 AS BIGINT) AS c FROM sale_history WHERE each_price IS NOT NULL),
e AS (SELECT MIN(c) AS lo, MAX(c) AS hi FROM p),
b AS (
  SELECT CASE WHEN e.hi = e.lo THEN 1 ELSE LEAST((20 * (c - e.lo)) // (e.hi - e.lo) + 1, 20) END AS Bin, e.lo, e.hi
  FROM p, e)
SELECT CAST(Bin AS INTEGER) AS Bin, (lo + (Bin - 1) * (hi - lo) / 20.0) / 100.0 AS Low,
       (lo + Bin * (hi - lo) / 20.0) / 100.0 AS High, CAST(COUNT(*) AS BIGINT) AS Row_Count
FROM b GROUP BY Bin, lo, hi
