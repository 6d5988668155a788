-- wide_migration: reference result in DuckDB SQL over the warehouse tables.
WITH long AS (
  SELECT f.program_id, f.student_id, f.academic_history_id, d.year, d.semester, f.group_id,
         f.course_id, cg.sia_code,
         lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS column_name,
         CASE WHEN isnan(f.grade) THEN NULL ELSE f.grade END AS grade
  FROM grade_facts f
  JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id),
k6 AS (SELECT DISTINCT program_id, student_id, academic_history_id, year, semester, group_id FROM long),
cells6 AS (SELECT DISTINCT program_id, student_id, academic_history_id, year, semester, group_id, column_name
           FROM long WHERE grade IS NOT NULL),
k5 AS (SELECT DISTINCT program_id, student_id, academic_history_id, year, semester FROM long),
cells5 AS (SELECT DISTINCT program_id, student_id, academic_history_id, year, semester, column_name
           FROM long WHERE grade IS NOT NULL),
catalog AS (SELECT count(DISTINCT (course_id, sia_code)) AS n FROM course_groups)
SELECT 'program' AS layout, (SELECT count(*) FROM k6) AS rows, (SELECT count(*) FROM cells6) AS filled_cells,
       CAST((SELECT n FROM catalog) AS INTEGER) AS course_columns
UNION ALL SELECT 'term', (SELECT count(*) FROM k6), (SELECT count(*) FROM cells6), CAST((SELECT n FROM catalog) AS INTEGER)
UNION ALL SELECT 'student', (SELECT count(*) FROM k5), (SELECT count(*) FROM cells5), CAST((SELECT n FROM catalog) AS INTEGER)
