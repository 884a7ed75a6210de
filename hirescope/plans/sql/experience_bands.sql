-- Applications, hires and hire rate per experience band.
WITH j AS (
  SELECT CASE WHEN c.years_of_experience < 2 THEN '0-2' WHEN c.years_of_experience < 5 THEN '2-5'
              WHEN c.years_of_experience < 10 THEN '5-10' WHEN c.years_of_experience < 15 THEN '10-15' ELSE '15+' END AS b, a.status
  FROM applications a JOIN candidates c ON a.candidate_id = c.id WHERE c.years_of_experience IS NOT NULL
), g AS (SELECT b, count(*) AS n, count(*) FILTER (WHERE status = 'hired') AS h FROM j GROUP BY b)
SELECT b AS experience_band, n AS total_applications, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct_of_applicants,
       h AS total_hires, ((2000 * h + sum(h) OVER ()) // (2 * nullif(sum(h) OVER (), 0))) / 10.0 AS pct_of_hires,
       ((2000 * h + n) // (2 * n)) / 10.0 AS hire_rate_pct
FROM g
