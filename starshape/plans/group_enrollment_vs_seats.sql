-- group_enrollment_vs_seats: reference result in DuckDB SQL over the warehouse tables.
SELECT f.course_id, f.group_id, d.year, d.semester,
       count(DISTINCT f.student_id) AS enrolled, any_value(cg.seats) AS seats,
       CASE WHEN any_value(cg.seats) IS NOT NULL THEN count(DISTINCT f.student_id) > any_value(cg.seats) END AS over_capacity
FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
GROUP BY f.course_id, f.group_id, d.year, d.semester
