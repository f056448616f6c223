WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
a AS (SELECT student_id,
             sum(CASE WHEN mark IS NOT NULL AND NOT isnan(mark) AND mark BETWEEN 0 AND 20 THEN mark * coefficient END)
           / sum(CASE WHEN mark IS NOT NULL AND NOT isnan(mark) AND mark BETWEEN 0 AND 20 THEN coefficient END) AS avg_mark
      FROM d GROUP BY student_id),
e AS (SELECT *, lower(trim(status)) AS st FROM attendance_events WHERE status IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id, session_start ORDER BY recorded_at DESC, event_id DESC) AS rn FROM e) WHERE rn = 1),
r AS (SELECT student_id, count(*) FILTER (WHERE st IN ('present', 'late')) AS att, count(*) FILTER (WHERE st = 'absent') AS ab FROM f GROUP BY student_id),
rr AS (SELECT student_id, CASE WHEN att + ab > 0 THEN 100.0 * att / (att + ab) END AS rate FROM r)
SELECT s.student_id, s.school_id,
       coalesce(a.avg_mark, CASE WHEN isnan(s.average_grade) THEN NULL ELSE s.average_grade END) AS average_grade,
       coalesce(rr.rate, s.attendance) AS attendance,
       CASE WHEN lower(trim(s.major)) IN ('scientific', 'literary') THEN lower(trim(s.major)) END AS major
FROM students s LEFT JOIN a ON s.student_id = a.student_id LEFT JOIN rr ON s.student_id = rr.student_id
