WITH u AS (SELECT average_grade AS x FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 15.0 AS w FROM u HAVING count(x) > 0),
r0 AS (SELECT x, lo, hi, w, CASE WHEN hi = lo THEN 1 ELSE CAST(floor((x - lo) / w) AS INTEGER) + 1 END AS raw FROM u, b),
r1 AS (SELECT x, lo, hi, w, CASE WHEN hi > lo AND raw < 15 AND x >= lo + raw * w THEN raw + 1 ELSE raw END AS raw FROM r0),
r2 AS (SELECT hi, lo, CASE WHEN hi > lo AND raw > 1 AND x < lo + (raw - 1) * w THEN raw - 1 ELSE raw END AS raw FROM r1),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(raw, 1), 15) END AS bin, count(*) AS n FROM r2 GROUP BY 1),
e AS (SELECT CAST(i AS INTEGER) AS bin,
             CASE WHEN hi = lo THEN lo ELSE lo + (i - 1) * w END AS lower,
             CASE WHEN hi = lo THEN hi ELSE lo + i * w END AS upper
      FROM b, range(1, 16) t(i) WHERE hi > lo OR i = 1)
SELECT e.bin, e.lower, e.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM e LEFT JOIN c ON e.bin = c.bin
