-- professor_documents: reference result in DuckDB SQL over the warehouse tables.
SELECT professor_id, name, strftime(birthdate, '%Y-%m-%d') AS birthdate, nationality, gender,
       status, strftime(entrance_date, '%Y-%m-%d') AS entrance_date,
       strftime(retirement_date, '%Y-%m-%d') AS retirement_date
FROM professors
