-- stream_fact_dedup: reference result in DuckDB SQL over the warehouse tables.
SELECT DISTINCT student_id, academic_history_id, program_id, course_id, group_id, professor_id,
       grade_date_id, grade, approved, recorded_at
FROM grade_facts
