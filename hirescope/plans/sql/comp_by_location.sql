-- Accepted first offers per location with at least ten of them; means are rounded from whole cents.
WITH g AS (
  SELECT min(location) AS location, list(base_salary ORDER BY base_salary) AS sorted, count(*) AS n,
         CAST(sum(100 * base_salary) AS HUGEINT) AS base_cents
  FROM job_requisitions r JOIN applications a ON a.requisition_id = r.id JOIN offers ON application_id = a.id
  WHERE offers.status = 'accepted' AND offer_version = 1 AND location IS NOT NULL
  GROUP BY lower(strip_accents(rtrim(location)))
)
SELECT location, n AS accepted_offers, CAST((base_cents + 50 * n) // (100 * n) AS DOUBLE) AS avg_base_salary,
       sorted[n // 4] AS p25_base_salary, sorted[n // 2] AS median_base_salary, sorted[3 * n // 4] AS p75_base_salary
FROM g WHERE n >= 10
