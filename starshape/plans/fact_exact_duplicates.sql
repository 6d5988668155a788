-- fact_exact_duplicates: reference result in DuckDB SQL over the warehouse tables.
SELECT student_id, academic_history_id, program_id, course_id, group_id, professor_id,
       grade_date_id, grade, approved, recorded_at, count(*) AS copies
FROM grade_facts
GROUP BY ALL HAVING count(*) >= 2
