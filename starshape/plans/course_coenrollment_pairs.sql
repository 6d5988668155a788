-- course_coenrollment_pairs: reference result in DuckDB SQL over the warehouse tables.
WITH b AS (
  SELECT DISTINCT f.student_id, d.year, d.semester, f.course_id
  FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id),
pairs AS (
  SELECT a.course_id AS course_a, c.course_id AS course_b, count(*) AS students
  FROM b a JOIN b c ON a.student_id = c.student_id AND a.year = c.year AND a.semester = c.semester
                    AND a.course_id < c.course_id
  GROUP BY a.course_id, c.course_id)
SELECT CAST(row_number() OVER (ORDER BY students DESC, course_a, course_b) AS INTEGER) AS rank,
       course_a, course_b, students
FROM pairs ORDER BY students DESC, course_a, course_b LIMIT 100
