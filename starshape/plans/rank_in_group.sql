-- rank_in_group: reference result in DuckDB SQL over the warehouse tables.
WITH current_facts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY academic_history_id, course_id, group_id, grade_date_id
      ORDER BY recorded_at DESC, grade DESC NULLS LAST, approved DESC NULLS LAST,
               professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS rn
    FROM grade_facts)
  WHERE rn = 1),
k AS (SELECT c.course_id, c.group_id, d.year, d.semester, c.academic_history_id, c.student_id,
             c.grade_date_id, c.grade
      FROM current_facts c JOIN term_dates d ON c.grade_date_id = d.date_id
      WHERE c.grade IS NOT NULL AND NOT isnan(c.grade) AND c.grade BETWEEN 0.0 AND 5.0)
SELECT *, CAST(rank() OVER (PARTITION BY course_id, group_id, year, semester ORDER BY grade DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY course_id, group_id, year, semester) AS group_size
FROM k
