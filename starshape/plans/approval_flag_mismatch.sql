-- approval_flag_mismatch: reference result in DuckDB SQL over the warehouse tables.
SELECT student_id, academic_history_id, course_id, group_id, grade_date_id, grade, approved,
       CAST(CASE WHEN grade >= 3.0 THEN 1 ELSE 0 END AS INTEGER) AS expected
FROM grade_facts
WHERE grade IS NOT NULL AND NOT isnan(grade) AND grade BETWEEN 0.0 AND 5.0 AND approved IS NOT NULL AND approved <> CASE WHEN grade >= 3.0 THEN 1 ELSE 0 END
