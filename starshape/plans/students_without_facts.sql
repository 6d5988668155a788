-- students_without_facts: reference result in DuckDB SQL over the warehouse tables.
SELECT s.student_id, s.name,
       (SELECT count(*) FROM academic_histories h WHERE h.student_id = s.student_id) AS histories
FROM students s
WHERE NOT EXISTS (SELECT 1 FROM grade_facts f WHERE f.student_id = s.student_id)
