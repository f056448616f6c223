WITH u AS (SELECT student_id, attendance AS x, average_grade AS y, major FROM students
           WHERE average_grade IS NOT NULL AND NOT isnan(average_grade) AND attendance IS NOT NULL AND NOT isnan(attendance)),
m AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM u),
p AS (SELECT sxy / sxx AS slope, ay - sxy / sxx * ax AS intercept FROM m WHERE n >= 3 AND sxx > 0),
r AS (SELECT u.*, intercept + slope * x AS pred, round_even((y - (intercept + slope * x)) * 100, 0) / 100 AS residual FROM u, p),
k AS (SELECT *, row_number() OVER (ORDER BY abs(residual) DESC, CAST(substr(student_id, 2) AS BIGINT), student_id) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, student_id, x AS attendance, y AS average_grade, pred AS predicted_grade, residual, major
FROM k WHERE rank <= 3
