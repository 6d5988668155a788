-- late_grade_audit: reference result in DuckDB SQL over the warehouse tables.
SELECT * FROM (
  SELECT f.student_id, f.academic_history_id, f.course_id, f.group_id, f.grade_date_id, f.recorded_at,
         make_date(d.year, CASE WHEN d.semester = 1 THEN 6 ELSE 12 END, CASE WHEN d.semester = 1 THEN 30 ELSE 31 END) AS term_end,
         CAST((DATE '1970-01-01' + CAST(floor(epoch(f.recorded_at) / 86400) AS INTEGER))
              - make_date(d.year, CASE WHEN d.semester = 1 THEN 6 ELSE 12 END, CASE WHEN d.semester = 1 THEN 30 ELSE 31 END) AS INTEGER) AS days_late
  FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id)
WHERE days_late > 30
