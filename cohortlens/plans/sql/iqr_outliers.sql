WITH u AS (SELECT * FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
q AS (SELECT quantile_cont(average_grade, 0.25) AS q1, quantile_cont(average_grade, 0.75) AS q3 FROM u),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT student_id, average_grade, attendance, major,
       CASE WHEN average_grade < lower_fence THEN 'low' ELSE 'high' END AS type_iqr, lower_fence, upper_fence
FROM u, f WHERE average_grade < lower_fence OR average_grade > upper_fence
