-- student_term_average: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1), kept AS (
  SELECT c.*, d.year, d.semester, cg.credits FROM current_facts c
  JOIN term_dates d ON c.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = c.course_id AND cg.group_id = c.group_id
  WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0)
SELECT max(student_id) AS student_id, academic_history_id, year, semester, count(*) AS courses,
       sum(credits) AS credits,
       CASE WHEN sum(credits) <> 0 THEN sum(grade * credits) / sum(credits) END AS term_average
FROM kept GROUP BY academic_history_id, year, semester
