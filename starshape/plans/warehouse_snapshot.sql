-- warehouse_snapshot: reference result in DuckDB SQL over the warehouse tables.
SELECT 'grade_facts' AS table_name, count(*) AS rows FROM grade_facts UNION ALL SELECT 'students' AS table_name, count(*) AS rows FROM students UNION ALL SELECT 'academic_histories' AS table_name, count(*) AS rows FROM academic_histories UNION ALL SELECT 'course_groups' AS table_name, count(*) AS rows FROM course_groups UNION ALL SELECT 'professors' AS table_name, count(*) AS rows FROM professors UNION ALL SELECT 'term_dates' AS table_name, count(*) AS rows FROM term_dates UNION ALL SELECT 'study_programs' AS table_name, count(*) AS rows FROM study_programs
