-- avg_by_term: mean of three course cells over each term's wide rows, 0.0 when a term has none.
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
  GROUP BY program_id, student_id, academic_history_id, year, semester, group_id, column_name)
SELECT year, semester,
       coalesce(avg(grade) FILTER (WHERE column_name = 'grades_46_2025972'), 0.0) AS avg_grades_46_2025972,
       coalesce(avg(grade) FILTER (WHERE column_name = 'grades_29_1000048_b'), 0.0) AS avg_grades_29_1000048_b,
       coalesce(avg(grade) FILTER (WHERE column_name = 'grades_10_1000005_b'), 0.0) AS avg_grades_10_1000005_b
FROM k6
GROUP BY year, semester
