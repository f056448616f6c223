WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
v AS (SELECT 'coefficient' AS column_name, CAST(coefficient AS DOUBLE) AS x FROM d
      UNION ALL SELECT 'mark', CASE WHEN isnan(mark) THEN NULL ELSE mark END FROM d)
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
