-- stream_term_course_averages: reference result in DuckDB SQL over the warehouse tables.
SELECT d.year, d.semester, f.course_id, count(*) AS facts,
       count(*) FILTER (WHERE f.grade IS NOT NULL AND NOT isnan(f.grade) AND f.grade BETWEEN 0.0 AND 5.0) AS graded,
       avg(f.grade) FILTER (WHERE f.grade IS NOT NULL AND NOT isnan(f.grade) AND f.grade BETWEEN 0.0 AND 5.0) AS avg_grade
FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
GROUP BY d.year, d.semester, f.course_id
