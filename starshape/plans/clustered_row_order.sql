-- clustered_row_order: reference result in DuckDB SQL over the warehouse tables.
WITH long AS (
  SELECT f.program_id, f.student_id, f.academic_history_id, d.year, d.semester, f.group_id,
         f.course_id, cg.sia_code,
         lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS column_name,
         CASE WHEN isnan(f.grade) THEN NULL ELSE f.grade END AS grade
  FROM grade_facts f
  JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id),
keys AS (SELECT DISTINCT program_id, student_id, academic_history_id, year, semester, group_id FROM long)
SELECT year, semester, program_id, student_id, academic_history_id, group_id,
       row_number() OVER (PARTITION BY year, semester ORDER BY program_id, student_id, academic_history_id, group_id) AS position,
       count(*) OVER (PARTITION BY year, semester) AS partition_rows
FROM keys
