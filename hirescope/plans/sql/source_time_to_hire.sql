-- Days from opening to hire per source: days are sorted into a list per group, and quartiles read at their positions in it.
WITH fills AS (
  SELECT source, CAST(trunc((epoch_us(applied_at) - epoch_us(opened_at)) / 86400e6) AS BIGINT) AS days
  FROM applications JOIN job_requisitions r ON r.id = requisition_id
  WHERE applications.status = 'hired' AND opened_at IS NOT NULL
),
g AS (SELECT source, list(days ORDER BY days) AS sorted, count(*) AS n, sum(days) AS total FROM fills GROUP BY source)
SELECT source, n AS total_hires, sorted[n // 4] AS p25_days, sorted[n // 2] AS median_days, sorted[3 * n // 4] AS p75_days,
       sign(total) * ((20 * abs(total) + n) // (2 * nullif(n, 0))) / 10.0 AS avg_days
FROM g
