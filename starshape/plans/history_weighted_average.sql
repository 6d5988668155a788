-- history_weighted_average: reference result in DuckDB SQL over the warehouse tables.
WITH att AS (
  SELECT academic_history_id, course_id, student_id, grade, credits FROM (
    SELECT f.*, cg.credits, row_number() OVER (
      PARTITION BY f.academic_history_id, f.course_id
      ORDER BY f.grade_date_id DESC, f.recorded_at DESC, f.grade DESC) AS rn
    FROM grade_facts f JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
    WHERE f.grade IS NOT NULL AND NOT isnan(f.grade) AND f.grade BETWEEN 0.0 AND 5.0)
  WHERE rn = 1),
hist AS (
  SELECT academic_history_id, count(*) AS courses, sum(credits) AS credits,
         CASE WHEN sum(credits) <> 0 THEN CAST(sum(CAST(grade AS DECIMAL(18,6)) * credits) AS DOUBLE) / sum(credits) END AS weighted_average,
         coalesce(sum(CASE WHEN grade >= 3.0 THEN credits END), 0) AS passed_credits
  FROM att GROUP BY academic_history_id)
SELECT academic_history_id, courses, credits, weighted_average, passed_credits FROM hist
