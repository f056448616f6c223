WITH e AS (SELECT *, lower(trim(status)) AS st FROM attendance_events WHERE status IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id, session_start
                                               ORDER BY recorded_at DESC, event_id DESC) AS rn FROM e) WHERE rn = 1),
c AS (SELECT student_id, count(*) FILTER (WHERE st IN ('present', 'late')) AS att, count(*) FILTER (WHERE st = 'absent') AS ab
      FROM f GROUP BY student_id),
r AS (SELECT student_id, 100.0 * att / (att + ab) AS rate FROM c WHERE att + ab > 0)
SELECT s.school_id, CAST(count(*) AS BIGINT) AS n_students, avg(r.rate) AS mean_attendance,
       quantile_cont(r.rate, 0.5) AS median_attendance,
       CAST(count(*) FILTER (WHERE r.rate < 80) AS BIGINT) AS n_below_alert,
       count(*) FILTER (WHERE r.rate < 80) / count(*) AS share_below_alert
FROM r JOIN students s ON r.student_id = s.student_id GROUP BY s.school_id
