WITH u AS (SELECT average_grade AS x FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
s AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
             avg(x) AS mean, stddev_samp(x) AS sd FROM u),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM s)
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
       (SELECT min(x) FROM u WHERE x >= lower_fence) AS lower_whisker,
       (SELECT max(x) FROM u WHERE x <= upper_fence) AS upper_whisker,
       CAST((SELECT count(*) FROM u WHERE sd > 0 AND abs((x - mean) / sd) > 2.0) AS BIGINT) AS n_marked
FROM f
