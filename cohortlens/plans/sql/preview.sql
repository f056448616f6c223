SELECT * FROM students ORDER BY CAST(substr(student_id, 2) AS BIGINT), student_id LIMIT 5
