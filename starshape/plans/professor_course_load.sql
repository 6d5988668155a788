-- professor_course_load: reference result in DuckDB SQL over the warehouse tables.
WITH j AS (
  SELECT f.professor_id, d.year, d.semester, f.course_id, f.group_id, f.student_id, cg.credits
  FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id
  WHERE f.professor_id IS NOT NULL),
g AS (SELECT professor_id, year, semester, count(*) AS groups, sum(credits) AS credits
      FROM (SELECT DISTINCT professor_id, year, semester, course_id, group_id, credits FROM j)
      GROUP BY professor_id, year, semester),
s AS (SELECT professor_id, year, semester, count(DISTINCT student_id) AS students FROM j GROUP BY ALL)
SELECT g.professor_id, g.year, g.semester, g.groups, s.students, g.credits
FROM g JOIN s USING (professor_id, year, semester)
