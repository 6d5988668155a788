-- program_mismatch_facts: reference result in DuckDB SQL over the warehouse tables.
SELECT f.student_id, f.academic_history_id, f.course_id, f.group_id, f.grade_date_id,
       f.program_id AS fact_program_id, h.program_id AS history_program_id
FROM grade_facts f JOIN academic_histories h ON h.academic_history_id = f.academic_history_id
WHERE f.program_id IS DISTINCT FROM h.program_id
