-- avg_by_student: mean of three course cells over the student-layout rows of each (student, history, program).
WITH long AS (
  SELECT f.program_id, f.student_id, f.academic_history_id, d.year, d.semester, f.group_id,
         lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS column_name,
         CASE WHEN isnan(f.grade) THEN NULL ELSE f.grade END AS grade
  FROM grade_facts f
  JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id),
k6 AS (
  SELECT program_id, student_id, academic_history_id, year, semester, group_id, column_name,
         CAST(max(grade) AS FLOAT) AS grade
  FROM long
  GROUP BY program_id, student_id, academic_history_id, year, semester, group_id, column_name),
k5 AS (
  SELECT student_id, academic_history_id, program_id, year, semester, max(group_id) AS group_id
  FROM k6
  GROUP BY student_id, academic_history_id, program_id, year, semester),
k5_cells AS (
  -- Each course's cell comes from the largest group of the K5 that fills it.
  SELECT student_id, academic_history_id, program_id, year, semester, column_name,
         arg_max(grade, group_id) AS grade
  FROM k6 WHERE grade IS NOT NULL
  GROUP BY student_id, academic_history_id, program_id, year, semester, column_name)
SELECT k.student_id, k.program_id,
       coalesce(avg(c.grade) FILTER (WHERE c.column_name = 'grades_46_2025972'), 0.0) AS avg_grades_46_2025972,
       coalesce(avg(c.grade) FILTER (WHERE c.column_name = 'grades_29_1000048_b'), 0.0) AS avg_grades_29_1000048_b,
       coalesce(avg(c.grade) FILTER (WHERE c.column_name = 'grades_10_1000005_b'), 0.0) AS avg_grades_10_1000005_b
FROM k5 k
LEFT JOIN k5_cells c USING (student_id, academic_history_id, program_id, year, semester)
GROUP BY k.student_id, k.academic_history_id, k.program_id
