-- program_term_rollup: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1),
kept AS (SELECT c.program_id, d.year, d.semester, c.grade FROM current_facts c
         JOIN term_dates d ON c.grade_date_id = d.date_id WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0)
SELECT 'term' AS level, program_id, year, semester, count(*) AS graded, avg(grade) AS avg_grade
FROM kept GROUP BY program_id, year, semester
UNION ALL
SELECT 'program', program_id, NULL, NULL, count(*), avg(grade) FROM kept GROUP BY program_id
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), avg(grade) FROM kept
