WITH ranked AS (
  SELECT academic_history_id AS history, course_id AS course, year * 2 + semester AS term, grade,
         row_number() OVER (PARTITION BY academic_history_id, course_id
                            ORDER BY year, semester, recorded_at DESC, grade DESC) AS nth
  FROM grade_facts JOIN term_dates ON grade_date_id = date_id
  WHERE grade IS NOT NULL AND NOT isnan(grade) AND grade BETWEEN 0 AND 5
), firsts AS (
  SELECT history, course, term, grade FROM ranked WHERE nth = 1
), courses AS (
  SELECT DISTINCT course FROM firsts
)
SELECT c.course AS earlier_course, l.course AS later_course,
       count(e.history) AS prepared, count(*) - count(e.history) AS unprepared,
       avg(l.grade) FILTER (e.history IS NOT NULL) AS prepared_avg,
       avg(l.grade) FILTER (e.history IS NULL) AS unprepared_avg
FROM firsts l JOIN courses c ON c.course <> l.course
LEFT JOIN firsts e ON e.history = l.history AND e.course = c.course AND e.term < l.term
GROUP BY ALL HAVING count(e.history) > 0
