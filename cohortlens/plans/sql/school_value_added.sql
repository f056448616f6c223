WITH u AS (SELECT school_id, average_grade AS y, attendance AS x FROM students
           WHERE average_grade BETWEEN 0 AND 20 AND attendance BETWEEN 0 AND 100
                 AND NOT isnan(average_grade) AND NOT isnan(attendance)),
line AS (SELECT regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM u),
e AS (SELECT school_id, y - a - b * x AS e FROM u, line),
m AS (SELECT school_id, count(*) AS n, avg(e) AS mean FROM e GROUP BY school_id),
w AS (SELECT sum((e - mean) ^ 2) AS within FROM e JOIN m USING (school_id)),
g AS (SELECT sum(n) AS total, count(*) AS j, sum(n * mean ^ 2) AS means, sum(n ^ 2) AS squares FROM m),
s AS (SELECT *, within / (total - j) AS s FROM g, w),
t AS (SELECT s, greatest(0, (means - (j - 1) * s) / (total - squares / total)) AS t FROM s)
SELECT school_id, n, mean AS mean_residual, mean * t / (t + s / n) AS effect, sqrt(t * s / (n * t + s)) AS std_error
FROM m, t
