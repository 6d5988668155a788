-- fact_quarantine: one row per fact row and failed check, the fact's values unchanged plus the reason.
WITH facts AS (
  SELECT student_id, academic_history_id, program_id, course_id, group_id, professor_id,
         grade_date_id, grade, approved, recorded_at
  FROM grade_facts)
SELECT f.*, 'unknown_date' AS reason FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM term_dates d WHERE d.date_id = f.grade_date_id)
UNION ALL
SELECT f.*, 'unknown_group' FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM course_groups g WHERE g.course_id = f.course_id AND g.group_id = f.group_id)
UNION ALL
SELECT f.*, 'unknown_student' FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = f.student_id)
UNION ALL
SELECT f.*, 'unknown_history' FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM academic_histories h WHERE h.academic_history_id = f.academic_history_id)
UNION ALL
SELECT f.*, 'null_key' FROM facts f
WHERE f.program_id IS NULL OR f.student_id IS NULL OR f.academic_history_id IS NULL
