-- grade_corrections: reference result in DuckDB SQL over the warehouse tables.
WITH v AS (SELECT * FROM grade_facts WHERE grade IS NOT NULL AND NOT isnan(grade)),
cells AS (
  SELECT academic_history_id, course_id, group_id, grade_date_id, max(student_id) AS student_id,
         count(DISTINCT grade) AS versions,
         arg_min(grade, (recorded_at, -grade)) AS first_grade, min(recorded_at) AS first_recorded_at,
         arg_max(grade, (recorded_at, grade)) AS last_grade, max(recorded_at) AS last_recorded_at
  FROM v GROUP BY academic_history_id, course_id, group_id, grade_date_id)
SELECT * FROM cells WHERE versions >= 2
