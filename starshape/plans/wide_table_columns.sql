-- wide_table_columns: the six key columns, then one float column per distinct course of the catalog.
WITH keys(position, column_name, data_type) AS (
  VALUES (1, 'program_id', 'bigint'), (2, 'student_id', 'bigint'), (3, 'academic_history_id', 'bigint'),
         (4, 'year', 'int'), (5, 'semester', 'int'), (6, 'group_id', 'bigint')),
courses AS (
  SELECT DISTINCT course_id,
         lower('grades_' || CAST(course_id AS VARCHAR) || '_' || replace(sia_code, '-', '_')) AS column_name
  FROM course_groups)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM keys
UNION ALL
SELECT CAST(6 + row_number() OVER (ORDER BY course_id, column_name) AS INTEGER), column_name, 'float'
FROM courses
