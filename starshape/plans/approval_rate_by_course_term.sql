-- approval_rate_by_course_term: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1)
SELECT c.course_id, d.year, d.semester, count(*) AS decided,
       count(*) FILTER (WHERE c.approved = 1) AS approved,
       count(*) FILTER (WHERE c.approved = 1) / count(*) AS approval_rate
FROM current_facts c JOIN term_dates d ON c.grade_date_id = d.date_id
WHERE c.approved IS NOT NULL
GROUP BY c.course_id, d.year, d.semester
