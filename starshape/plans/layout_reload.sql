-- layout_reload: after the reload, exactly the term layout of the facts dated 2018-01-01 or later.
WITH long AS (
  SELECT f.program_id, f.student_id, f.academic_history_id, d.year, d.semester, f.group_id,
         lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS column_name,
         CASE WHEN isnan(f.grade) THEN NULL ELSE f.grade END AS grade
  FROM grade_facts f
  JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
  WHERE f.grade_date_id >= 20180101),
k6 AS (
  SELECT program_id, student_id, academic_history_id, year, semester, group_id, column_name,
         CAST(max(grade) AS FLOAT) AS grade
  FROM long
  GROUP BY program_id, student_id, academic_history_id, year, semester, group_id, column_name)
SELECT program_id, student_id, academic_history_id, year, semester, group_id,
       map_from_entries(list_filter(list({'k': column_name, 'v': grade}), lambda e: e.v IS NOT NULL)) AS cells
FROM k6
GROUP BY program_id, student_id, academic_history_id, year, semester, group_id
