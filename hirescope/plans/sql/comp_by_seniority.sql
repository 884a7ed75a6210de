-- Accepted first offers per seniority level; means are rounded from whole cents.
WITH g AS (
  SELECT seniority_level, list(base_salary ORDER BY base_salary) AS sorted, count(*) AS n,
         CAST(sum(100 * base_salary) AS HUGEINT) AS base_cents,
         CAST(sum(100 * (base_salary + ifnull(signing_bonus, 0) + ifnull(equity_value, 0))) AS HUGEINT) AS total_cents
  FROM job_requisitions r JOIN applications a ON a.requisition_id = r.id JOIN offers ON application_id = a.id
  WHERE offers.status = 'accepted' AND offer_version = 1 AND seniority_level IS NOT NULL
  GROUP BY seniority_level
)
SELECT CAST(list_position(['intern', 'entry', 'mid', 'senior', 'staff', 'manager', 'director', 'vp', 'executive'], seniority_level) AS INTEGER) AS seniority_order,
       seniority_level, n AS accepted_offers, CAST((base_cents + 50 * n) // (100 * n) AS DOUBLE) AS avg_base_salary,
       sorted[n // 4] AS p25_base_salary, sorted[n // 2] AS median_base_salary, sorted[3 * n // 4] AS p75_base_salary,
       CAST((total_cents + 50 * n) // (100 * n) AS DOUBLE) AS avg_total_comp
FROM g
