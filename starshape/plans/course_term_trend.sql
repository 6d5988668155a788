-- course_term_trend: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1),
t AS (SELECT c.course_id, d.year, d.semester, avg(c.grade) AS avg_grade
      FROM current_facts c JOIN term_dates d ON c.grade_date_id = d.date_id
      WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0 GROUP BY c.course_id, d.year, d.semester)
SELECT course_id, year, semester, avg_grade,
       lag(avg_grade) OVER (PARTITION BY course_id ORDER BY year, semester) AS previous_avg,
       avg_grade - lag(avg_grade) OVER (PARTITION BY course_id ORDER BY year, semester) AS change
FROM t
