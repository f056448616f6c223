WITH u AS (SELECT average_grade AS x FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade))
SELECT CAST(count(x) AS BIGINT) AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std_dev,
       var_samp(x) AS variance, max(x) - min(x) AS range, min(x) AS minimum, max(x) AS maximum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
       quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM u
