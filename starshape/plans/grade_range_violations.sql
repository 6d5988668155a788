-- grade_range_violations: reference result in DuckDB SQL over the warehouse tables.
SELECT student_id, academic_history_id, course_id, group_id, grade_date_id, grade, recorded_at,
       CASE WHEN isnan(grade) THEN 'nan' ELSE 'out_of_range' END AS issue
FROM grade_facts
WHERE isnan(grade) OR grade < 0.0 OR grade > 5.0
