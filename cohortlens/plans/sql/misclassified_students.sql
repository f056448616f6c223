WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prediction_id) AS rn FROM model_predictions) WHERE rn = 1)
SELECT p.prediction_id, p.run_id, p.model, p.student_id,
       CASE WHEN p.label = 0 THEN 'false_positive' ELSE 'false_negative' END AS kind, s.average_grade, s.attendance
FROM p LEFT JOIN students s ON p.student_id = s.student_id WHERE p.label <> p.prediction
