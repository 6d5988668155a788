-- avg_by_term_course: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1)
SELECT d.year, d.semester, c.course_id, count(DISTINCT c.student_id) AS students,
       count(*) FILTER (WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0) AS graded,
       avg(c.grade) FILTER (WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0) AS avg_grade,
       min(c.grade) FILTER (WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0) AS min_grade,
       max(c.grade) FILTER (WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0) AS max_grade
FROM current_facts c JOIN term_dates d ON c.grade_date_id = d.date_id
GROUP BY d.year, d.semester, c.course_id
