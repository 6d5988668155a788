-- course_documents: reference result in DuckDB SQL over the warehouse tables.
WITH first_row AS (
  SELECT course_id, sia_code, name, credits, hourly_intensity
  FROM (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY group_id) AS rn FROM course_groups)
  WHERE rn = 1),
groups AS (
  SELECT course_id,
         list({'group_id': group_id, 'group_number': group_number, 'seats': seats,
               'hourly_intensity_am': hourly_intensity_am, 'hourly_intensity_pm': hourly_intensity_pm}
              ORDER BY group_id, group_number, seats, hourly_intensity_am, hourly_intensity_pm) AS groups
  FROM course_groups GROUP BY course_id)
SELECT f.course_id, f.sia_code, f.name, f.credits, f.hourly_intensity, g.groups
FROM first_row f JOIN groups g USING (course_id)
