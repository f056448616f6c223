WITH u AS (SELECT * FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
s AS (SELECT school_id, avg(average_grade) AS mean, stddev_samp(average_grade) AS std_dev FROM u GROUP BY school_id),
z AS (SELECT u.school_id, u.student_id, u.average_grade, (u.average_grade - s.mean) / s.std_dev AS z_score, s.mean, s.std_dev
      FROM u JOIN s ON u.school_id = s.school_id WHERE s.std_dev > 0)
SELECT school_id, student_id, average_grade, z_score, CASE WHEN z_score < 0 THEN 'low' ELSE 'high' END AS type_z, mean, std_dev
FROM z WHERE abs(z_score) > 2.0
