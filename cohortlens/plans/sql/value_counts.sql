SELECT major, CAST(count(*) AS BIGINT) AS n FROM students WHERE major IS NOT NULL GROUP BY major ORDER BY n DESC, major
