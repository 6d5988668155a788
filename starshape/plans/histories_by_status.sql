-- histories_by_status: reference result in DuckDB SQL over the warehouse tables.
SELECT program_id, lower(trim(status)) AS status_key, count(*) AS histories,
       count(*) FILTER (WHERE end_date IS NULL) AS open
FROM academic_histories GROUP BY program_id, lower(trim(status))
