-- student_running_average: reference result in DuckDB SQL over the warehouse tables.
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
  WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0),
per_term AS (
  SELECT academic_history_id, year, semester, sum(credits) AS term_credits, sum(grade * credits) AS points
  FROM kept GROUP BY academic_history_id, year, semester),
cum AS (
  SELECT *, sum(term_credits) OVER w AS cumulative_credits, sum(points) OVER w AS cum_points
  FROM per_term
  WINDOW w AS (PARTITION BY academic_history_id ORDER BY year, semester ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT academic_history_id, year, semester, term_credits,
       CASE WHEN term_credits <> 0 THEN points / term_credits END AS term_average,
       cumulative_credits,
       CASE WHEN cumulative_credits <> 0 THEN cum_points / cumulative_credits END AS cumulative_average
FROM cum
