WITH u AS (SELECT * FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
s AS (SELECT avg(average_grade) AS mean, stddev_samp(average_grade) AS std_dev FROM u),
z AS (SELECT u.*, (average_grade - mean) / std_dev AS z_score FROM u, s WHERE std_dev > 0)
SELECT student_id, average_grade, attendance, major, z_score, CASE WHEN z_score < 0 THEN 'low' ELSE 'high' END AS type_z
FROM z WHERE abs(z_score) > 2.0
