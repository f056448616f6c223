WITH g AS (SELECT school_id, average_grade AS x FROM students WHERE average_grade IS NOT NULL AND NOT isnan(average_grade)),
q AS (SELECT school_id, avg(x) AS mean_grade, quantile_cont(x, 0.5) AS median_grade,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM g GROUP BY school_id),
o AS (SELECT g.school_id, count(*) AS n_out FROM g JOIN q ON g.school_id = q.school_id
      WHERE g.x < q.q1 - 1.5 * (q.q3 - q.q1) OR g.x > q.q3 + 1.5 * (q.q3 - q.q1) GROUP BY g.school_id),
s AS (SELECT school_id, count(*) AS n_students,
             avg(CASE WHEN isnan(attendance) THEN NULL ELSE attendance END) AS mean_attendance,
             count(*) FILTER (WHERE lower(trim(major)) = 'scientific') AS sci,
             count(*) FILTER (WHERE lower(trim(major)) = 'literary') AS lit
      FROM students GROUP BY school_id)
SELECT sc.school_id, trim(sc.school_name) AS school_name, sc.region, CAST(coalesce(s.n_students, 0) AS BIGINT) AS n_students,
       q.mean_grade, q.median_grade, s.mean_attendance,
       CASE WHEN s.sci + s.lit > 0 THEN s.sci / (s.sci + s.lit) END AS scientific_share,
       CAST(coalesce(o.n_out, 0) AS BIGINT) AS n_iqr_outliers
FROM schools sc LEFT JOIN s ON sc.school_id = s.school_id LEFT JOIN q ON sc.school_id = q.school_id
LEFT JOIN o ON sc.school_id = o.school_id
