-- course_name_conflicts: reference result in DuckDB SQL over the warehouse tables.
SELECT course_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(DISTINCT (sia_code, name, credits, hourly_intensity)) AS variants
FROM course_groups GROUP BY course_id
HAVING count(DISTINCT (sia_code, name, credits, hourly_intensity)) > 1
