-- course_catalog: reference result in DuckDB SQL over the warehouse tables.
WITH pairs AS (
  SELECT DISTINCT course_id, sia_code,
         lower('grades_' || CAST(course_id AS VARCHAR) || '_' || replace(sia_code, '-', '_')) AS column_name
  FROM course_groups)
SELECT course_id, sia_code, column_name,
       CAST(row_number() OVER (ORDER BY course_id, column_name) AS INTEGER) AS position
FROM pairs
