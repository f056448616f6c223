WITH d AS (SELECT file_id, body FROM result_files WHERE body IS NOT NULL AND json_valid(body)),
i AS (SELECT DISTINCT file_id, unnest(json_extract_string(body, '$.zscore_detection.students[*].student_id')) AS student_id FROM d)
SELECT student_id, CAST(count(*) AS BIGINT) AS n_documents FROM i WHERE student_id IS NOT NULL GROUP BY student_id
