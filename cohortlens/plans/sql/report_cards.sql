WITH d AS (SELECT DISTINCT record_id, student_id, term, lower(trim(subject)) AS subject, coefficient, mark
           FROM grade_records WHERE mark BETWEEN 0 AND 20 AND NOT isnan(mark)),
a AS (SELECT student_id, term, subject, sum(mark * coefficient) / sum(coefficient) AS average FROM d GROUP BY ALL
      UNION ALL
      SELECT student_id, term, 'ALL', sum(mark * coefficient) / sum(coefficient) FROM d GROUP BY ALL),
c AS (SELECT a.*, school_id, cohort_year FROM a JOIN students USING (student_id))
SELECT student_id, term, subject, school_id, cohort_year, average,
       count(*) OVER g AS group_size, avg(average) OVER g AS group_mean,
       1 + (SELECT count(*) FROM c AS o WHERE o.school_id = c.school_id AND o.cohort_year = c.cohort_year AND o.term = c.term
            AND o.subject = c.subject AND o.average >= c.average + 1e-9) AS rank
FROM c WINDOW g AS (PARTITION BY school_id, cohort_year, term, subject)
