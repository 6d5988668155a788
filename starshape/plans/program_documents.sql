-- program_documents: reference result in DuckDB SQL over the warehouse tables.
SELECT program_id, sia_code, name, education_level, department, faculty, campus,
       mandatory_disciplinary_credits, mandatory_fundamental_credits, optional_disciplinary_credits,
       optional_fundamental_credits, free_choice_credits
FROM study_programs
