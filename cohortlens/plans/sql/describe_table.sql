WITH v AS (
  SELECT 'school_id' AS column_name, CAST(school_id AS DOUBLE) AS x FROM students
  UNION ALL SELECT 'cohort_year', CAST(cohort_year AS DOUBLE) FROM students
  UNION ALL SELECT 'average_grade', CASE WHEN isnan(average_grade) THEN NULL ELSE average_grade END FROM students
  UNION ALL SELECT 'attendance', CASE WHEN isnan(attendance) THEN NULL ELSE attendance END FROM students
)
SELECT column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM v GROUP BY column_name
