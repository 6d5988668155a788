-- wide_upsert_load: the student layout of grades recorded before 2022-01-01 00:00 UTC, upserted
-- with the student layout of grades recorded at or after it (incoming keys and cells win).
WITH long AS (
  SELECT f.recorded_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AS incoming,
         f.program_id, f.student_id, f.academic_history_id, d.year, d.semester, f.group_id,
         lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS column_name,
         CASE WHEN isnan(f.grade) THEN NULL ELSE f.grade END AS grade
  FROM grade_facts f
  JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
  WHERE f.recorded_at IS NOT NULL),
k6 AS (
  SELECT incoming, program_id, student_id, academic_history_id, year, semester, group_id, column_name,
         CAST(max(grade) AS FLOAT) AS grade
  FROM long
  GROUP BY incoming, program_id, student_id, academic_history_id, year, semester, group_id, column_name),
k5 AS (
  -- Each side's student layout: the K5's largest group, and each course's cell from the largest
  -- group that fills it.
  SELECT incoming, student_id, academic_history_id, program_id, year, semester, max(group_id) AS group_id
  FROM k6
  GROUP BY incoming, student_id, academic_history_id, program_id, year, semester),
k5_cells AS (
  SELECT incoming, student_id, academic_history_id, program_id, year, semester, column_name,
         arg_max(grade, group_id) AS grade
  FROM k6 WHERE grade IS NOT NULL
  GROUP BY incoming, student_id, academic_history_id, program_id, year, semester, column_name),
merged_keys AS (
  SELECT student_id, academic_history_id, program_id, year, semester,
         arg_max(group_id, incoming) AS group_id
  FROM k5
  GROUP BY student_id, academic_history_id, program_id, year, semester),
merged_cells AS (
  SELECT student_id, academic_history_id, program_id, year, semester, column_name,
         arg_max(grade, incoming) AS grade
  FROM k5_cells
  GROUP BY student_id, academic_history_id, program_id, year, semester, column_name)
SELECT k.student_id, k.academic_history_id, k.program_id, k.year, k.semester, k.group_id,
       map_from_entries(list_filter(list({'k': c.column_name, 'v': c.grade}), lambda e: e.k IS NOT NULL)) AS cells
FROM merged_keys k
LEFT JOIN merged_cells c USING (student_id, academic_history_id, program_id, year, semester)
GROUP BY k.student_id, k.academic_history_id, k.program_id, k.year, k.semester, k.group_id
