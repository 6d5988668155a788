WITH studied AS (
  SELECT DISTINCT h.academic_history_id AS history, h.program_id, lower(trim(h.status)) AS status,
         d.year * 2 + d.semester - 1 AS term
  FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
  JOIN academic_histories h ON f.academic_history_id = h.academic_history_id
), spans AS (
  SELECT history, program_id, status, min(term) AS entry, max(term) AS last FROM studied GROUP BY ALL
), followed AS (
  SELECT s.*, unnest(range(s.entry, (SELECT max(term) FROM studied) + 1)) AS term FROM spans s
)
SELECT f.program_id, CAST(f.entry // 2 AS INTEGER) AS entry_year, CAST(f.entry % 2 + 1 AS INTEGER) AS entry_semester,
       CAST(f.term - f.entry AS INTEGER) AS terms_since, count(*) AS cohort_size, count(t.history) AS studying,
       count(*) FILTER (f.last < f.term AND f.status = 'graduated') AS graduated,
       count(*) FILTER (f.last < f.term AND f.status = 'withdrawn') AS withdrawn,
       count(t.history) / count(*) AS retention
FROM followed f LEFT JOIN studied t ON t.history = f.history AND t.term = f.term
GROUP BY f.program_id, f.entry, f.term
