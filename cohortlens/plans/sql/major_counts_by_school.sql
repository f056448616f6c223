SELECT school_id, cohort_year,
       CASE WHEN lower(trim(major)) IN ('scientific', 'literary') THEN lower(trim(major)) ELSE 'unknown' END AS major,
       CAST(count(*) AS BIGINT) AS n
FROM students GROUP BY 1, 2, 3
