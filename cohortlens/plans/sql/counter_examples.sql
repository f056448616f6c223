WITH u AS (SELECT student_id, attendance AS x, average_grade AS y, major FROM students
           WHERE average_grade IS NOT NULL AND NOT isnan(average_grade) AND attendance IS NOT NULL AND NOT isnan(attendance)),
m AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay, quantile_cont(x, 0.5) AS med FROM u),
p AS (SELECT sxy / sxx AS slope, ay - sxy / sxx * ax AS intercept, sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) AS rmse, med
      FROM m WHERE n >= 3 AND sxx > 0),
r AS (SELECT u.*, intercept + slope * x AS pred, round_even((y - (intercept + slope * x)) * 100, 0) / 100 AS residual, rmse, med FROM u, p)
SELECT student_id,
       CASE WHEN x >= med AND residual < -1.5 * rmse THEN 'high_attendance_fail' ELSE 'low_attendance_succeed' END AS kind,
       x AS attendance, y AS average_grade, pred AS predicted_grade, residual, major
FROM r WHERE (x >= med AND residual < -1.5 * rmse) OR (x < med AND residual > 1.5 * rmse)
