-- flat_grade_documents: reference result in DuckDB SQL over the warehouse tables.
WITH dn AS (
  SELECT f.student_id, s.name, s.birthdate, s.nationality, s.gender, s.country, s.city,
         f.academic_history_id, h.program_id, h.start_date AS history_start_date,
         h.end_date AS history_end_date, h.status AS history_status, cg.name AS course_name,
         f.course_id, f.group_id, cg.group_number, f.professor_id, cg.credits, f.grade_date_id,
         f.grade, f.approved
  FROM grade_facts f
  JOIN students s ON s.student_id = f.student_id
  JOIN academic_histories h ON h.academic_history_id = f.academic_history_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id),
flat AS (
  SELECT student_id, name, strftime(birthdate, '%Y-%m-%d') AS birthdate, nationality, gender,
         country, city, academic_history_id, program_id,
         strftime(history_start_date, '%Y-%m-%d') AS history_start_date,
         strftime(history_end_date, '%Y-%m-%d') AS history_end_date, history_status, course_name,
         course_id, group_id, group_number, professor_id, credits,
         CASE WHEN isnan(grade) THEN NULL ELSE grade END AS grade, approved
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY student_id, academic_history_id, course_id
      ORDER BY grade_date_id ASC NULLS LAST, group_id ASC NULLS LAST, professor_id ASC NULLS LAST,
               grade ASC NULLS LAST, approved ASC NULLS LAST) AS rn
    FROM dn)
  WHERE rn = 1)
SELECT * FROM flat
