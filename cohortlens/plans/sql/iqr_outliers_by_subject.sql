WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
u AS (SELECT record_id, student_id, lower(trim(subject)) AS subject, mark FROM d WHERE mark IS NOT NULL AND NOT isnan(mark)),
q AS (SELECT subject, quantile_cont(mark, 0.25) AS q1, quantile_cont(mark, 0.75) AS q3 FROM u GROUP BY subject),
f AS (SELECT subject, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT u.record_id, u.student_id, u.subject, u.mark,
       CASE WHEN u.mark < f.lower_fence THEN 'low' ELSE 'high' END AS type_iqr, f.lower_fence, f.upper_fence
FROM u JOIN f ON u.subject = f.subject WHERE u.mark < f.lower_fence OR u.mark > f.upper_fence
