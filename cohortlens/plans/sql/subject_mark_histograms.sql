WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
u AS (SELECT lower(trim(subject)) AS subject, mark AS x FROM d WHERE mark IS NOT NULL AND NOT isnan(mark) AND mark >= 0 AND mark <= 20),
b AS (SELECT subject, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 15.0 AS w FROM u GROUP BY subject),
r0 AS (SELECT u.subject, x, lo, hi, w, CASE WHEN hi = lo THEN 1 ELSE CAST(floor((x - lo) / w) AS INTEGER) + 1 END AS raw
       FROM u JOIN b ON u.subject = b.subject),
r1 AS (SELECT subject, x, lo, hi, w, CASE WHEN hi > lo AND raw < 15 AND x >= lo + raw * w THEN raw + 1 ELSE raw END AS raw FROM r0),
r2 AS (SELECT subject, hi, lo, CASE WHEN hi > lo AND raw > 1 AND x < lo + (raw - 1) * w THEN raw - 1 ELSE raw END AS raw FROM r1),
c AS (SELECT subject, CASE WHEN hi = lo THEN 1 ELSE least(greatest(raw, 1), 15) END AS bin, count(*) AS n FROM r2 GROUP BY 1, 2),
e AS (SELECT subject, CAST(i AS INTEGER) AS bin,
             CASE WHEN hi = lo THEN lo ELSE lo + (i - 1) * w END AS lower,
             CASE WHEN hi = lo THEN hi ELSE lo + i * w END AS upper
      FROM b, range(1, 16) t(i) WHERE hi > lo OR i = 1)
SELECT e.subject, e.bin, e.lower, e.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM e LEFT JOIN c ON e.subject = c.subject AND e.bin = c.bin
