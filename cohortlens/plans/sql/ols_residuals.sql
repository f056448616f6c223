WITH u AS (SELECT student_id, attendance AS x, average_grade AS y FROM students
           WHERE average_grade IS NOT NULL AND NOT isnan(average_grade) AND attendance IS NOT NULL AND NOT isnan(attendance)),
m AS (SELECT count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM u),
p AS (SELECT CASE WHEN n >= 3 AND sxx > 0 THEN sxy / sxx END AS slope,
             CASE WHEN n >= 3 AND sxx > 0 THEN ay - sxy / sxx * ax END AS intercept,
             CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) END AS rmse FROM m)
SELECT student_id, x AS attendance, y AS average_grade, intercept + slope * x AS predicted_grade,
       y - (intercept + slope * x) AS residual, coalesce(abs(y - (intercept + slope * x)) > 1.5 * rmse, false) AS flagged
FROM u, p
