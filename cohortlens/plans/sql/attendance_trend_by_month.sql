WITH e AS (SELECT *, lower(trim(status)) AS st FROM attendance_events WHERE status IS NOT NULL),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id, session_start
                                               ORDER BY recorded_at DESC, event_id DESC) AS rn FROM e) WHERE rn = 1),
j AS (SELECT s.school_id, CAST(date_trunc('month', f.session_start) AS DATE) AS month, f.st
      FROM f JOIN students s ON f.student_id = s.student_id)
SELECT school_id, month, CAST(count(*) AS BIGINT) AS n_roll_calls,
       CAST(count(*) FILTER (WHERE st = 'absent') AS BIGINT) AS n_absent,
       CASE WHEN count(*) FILTER (WHERE st IN ('present', 'late', 'absent')) > 0
            THEN 100.0 * (count(*) FILTER (WHERE st IN ('present', 'late')))
                 / (count(*) FILTER (WHERE st IN ('present', 'late', 'absent'))) END AS attendance
FROM j GROUP BY school_id, month
