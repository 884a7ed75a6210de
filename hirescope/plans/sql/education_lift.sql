-- Hire share over applicant share per education level, rounded from integer ratios.
WITH j AS (
  SELECT c.highest_education_level AS lvl, a.status FROM applications a JOIN candidates c ON a.candidate_id = c.id
  WHERE c.highest_education_level IS NOT NULL
), g AS (
  SELECT lvl, count(*) AS rows_, count(*) FILTER (WHERE status = 'hired') AS hires FROM j GROUP BY lvl
), t AS (SELECT sum(rows_) AS n, sum(hires) AS h FROM g)
SELECT lvl AS highest_education_level, rows_ AS all_applicants,
       ((2000 * rows_ + n) // (2 * n)) / 10.0 AS all_applicants_pct, hires,
       ((2000 * hires + h) // (2 * nullif(h, 0))) / 10.0 AS hired_pct,
       ((200 * hires * n + h * rows_) // (2 * nullif(h * rows_, 0))) / 100.0 AS lift
FROM g, t
