WITH c AS (SELECT * FROM (SELECT *, lower(trim(op)) AS op_l,
                                 row_number() OVER (PARTITION BY student_id, changed_at ORDER BY change_id DESC) AS rn
                          FROM student_updates) WHERE rn = 1),
v AS (SELECT student_id, NULL::TIMESTAMPTZ AS valid_from, '' AS op_l, school_id, average_grade, attendance, major FROM students
      UNION ALL SELECT student_id, changed_at, op_l, school_id, average_grade, attendance, major FROM c),
e AS (SELECT *, lead(valid_from) OVER (PARTITION BY student_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v)
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY valid_from NULLS FIRST)::INT AS version,
       valid_from, valid_to, school_id, average_grade, attendance, major
FROM e WHERE op_l <> 'delete'
