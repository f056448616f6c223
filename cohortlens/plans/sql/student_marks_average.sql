WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM grade_records) WHERE rn = 1),
m AS (SELECT student_id, term, coefficient, mark,
             (mark IS NOT NULL AND NOT isnan(mark) AND mark >= 0 AND mark <= 20) AS used FROM d),
g AS (SELECT student_id, term, coefficient, mark, used FROM m
      UNION ALL SELECT student_id, 'ALL', coefficient, mark, used FROM m)
SELECT student_id, term,
       sum(CASE WHEN used THEN mark * coefficient END) / sum(CASE WHEN used THEN coefficient END) AS avg_mark,
       CAST(count(*) FILTER (WHERE used) AS BIGINT) AS n_marks,
       CAST(count(*) FILTER (WHERE mark IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE mark IS NOT NULL AND NOT used) AS BIGINT) AS n_invalid
FROM g GROUP BY student_id, term
