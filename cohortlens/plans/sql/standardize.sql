WITH u AS (SELECT student_id, average_grade, attendance FROM students
           WHERE average_grade IS NOT NULL AND NOT isnan(average_grade) AND attendance IS NOT NULL AND NOT isnan(attendance)),
s AS (SELECT avg(average_grade) AS mg, CASE WHEN stddev_pop(average_grade) > 0 THEN stddev_pop(average_grade) ELSE 1 END AS sg,
             avg(attendance) AS ma, CASE WHEN stddev_pop(attendance) > 0 THEN stddev_pop(attendance) ELSE 1 END AS sa FROM u)
SELECT student_id, average_grade, attendance, (average_grade - mg) / sg AS z_grade, (attendance - ma) / sa AS z_attendance FROM u, s
