-- avg_by_program_course: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1)
SELECT program_id, course_id, count(DISTINCT academic_history_id) AS histories,
       count(*) FILTER (WHERE grade IS NOT NULL AND NOT isnan(grade) AND grade BETWEEN 0.0 AND 5.0) AS graded,
       avg(grade) FILTER (WHERE grade IS NOT NULL AND NOT isnan(grade) AND grade BETWEEN 0.0 AND 5.0) AS avg_grade
FROM current_facts GROUP BY program_id, course_id
