-- retaken_courses: reference result in DuckDB SQL over the warehouse tables.
SELECT f.academic_history_id, f.course_id, max(f.student_id) AS student_id,
       count(DISTINCT (d.year, d.semester)) AS attempts, min(d.year) AS first_year, max(d.year) AS last_year,
       max(f.grade) FILTER (WHERE f.grade IS NOT NULL AND NOT isnan(f.grade) AND f.grade BETWEEN 0.0 AND 5.0) AS best_grade
FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
GROUP BY f.academic_history_id, f.course_id
HAVING count(DISTINCT (d.year, d.semester)) >= 2
