-- history_credit_progress: reference result in DuckDB SQL over the warehouse tables.
WITH passed AS (
  SELECT f.academic_history_id, f.course_id, max(cg.credits) AS credits
  FROM grade_facts f LEFT JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
  GROUP BY f.academic_history_id, f.course_id HAVING bool_or(f.approved = 1)),
per AS (SELECT academic_history_id, count(*) AS passed_courses, sum(credits) AS passed_credits
        FROM passed GROUP BY academic_history_id),
req AS (SELECT program_id, coalesce(mandatory_disciplinary_credits, 0) + coalesce(mandatory_fundamental_credits, 0)
          + coalesce(optional_disciplinary_credits, 0) + coalesce(optional_fundamental_credits, 0)
          + coalesce(free_choice_credits, 0) AS required FROM study_programs)
SELECT h.academic_history_id, h.program_id, coalesce(p.passed_courses, 0) AS passed_courses,
       coalesce(p.passed_credits, 0) AS passed_credits, r.required,
       CASE WHEN r.required <> 0 THEN coalesce(p.passed_credits, 0) / r.required END AS progress
FROM academic_histories h LEFT JOIN per p USING (academic_history_id) LEFT JOIN req r USING (program_id)
