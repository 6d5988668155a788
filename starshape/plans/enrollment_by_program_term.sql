-- enrollment_by_program_term: reference result in DuckDB SQL over the warehouse tables.
SELECT h.program_id, d.year, d.semester, count(DISTINCT f.student_id) AS students,
       count(DISTINCT f.academic_history_id) AS histories,
       count(DISTINCT (f.academic_history_id, f.course_id)) AS enrolments
FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
JOIN academic_histories h ON h.academic_history_id = f.academic_history_id
GROUP BY h.program_id, d.year, d.semester
