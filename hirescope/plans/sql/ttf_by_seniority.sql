-- Time to fill per seniority level: days are sorted into a list per level, and quartiles read at their positions in it.
WITH fills AS (
  SELECT seniority_level, CAST(trunc((epoch_us(applied_at) - epoch_us(opened_at)) / 86400e6) AS BIGINT) AS days
  FROM applications JOIN job_requisitions r ON r.id = requisition_id
  WHERE applications.status = 'hired' AND r.status = 'filled' AND opened_at IS NOT NULL AND seniority_level IS NOT NULL
), g AS (
  SELECT seniority_level, list(days ORDER BY days) AS sorted, count(*) AS n, sum(days) AS total FROM fills GROUP BY seniority_level
)
SELECT CAST(list_position(['intern', 'entry', 'mid', 'senior', 'staff', 'manager', 'director', 'vp', 'executive'], seniority_level) AS INTEGER) AS seniority_order,
       seniority_level, n AS filled_requisitions, sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10.0 AS avg_days_to_fill,
       sorted[n // 4] AS p25_days, sorted[n // 2] AS median_days, sorted[3 * n // 4] AS p75_days
FROM g
