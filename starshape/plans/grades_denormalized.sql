-- grades_denormalized: reference result in DuckDB SQL over the warehouse tables.
WITH dn AS (
  SELECT f.student_id, s.name, s.birthdate, s.nationality, s.gender, s.country, s.city,
         f.academic_history_id, h.program_id, h.start_date AS history_start_date,
         h.end_date AS history_end_date, h.status AS history_status, cg.name AS course_name,
         f.course_id, f.group_id, cg.group_number, f.professor_id, cg.credits, f.grade_date_id,
         f.grade, f.approved
  FROM grade_facts f
  JOIN students s ON s.student_id = f.student_id
  JOIN academic_histories h ON h.academic_history_id = f.academic_history_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id)
SELECT * FROM dn
