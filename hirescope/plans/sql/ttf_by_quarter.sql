-- Time to fill per quarter of opening.
WITH f AS (
  SELECT CAST(year(r.opened_at) AS INTEGER) AS y, CAST(quarter(r.opened_at) AS INTEGER) AS q, CASE WHEN epoch_us(a.applied_at) - epoch_us(r.opened_at) >= 0 THEN (epoch_us(a.applied_at) - epoch_us(r.opened_at)) // 86400000000 ELSE -((epoch_us(r.opened_at) - epoch_us(a.applied_at)) // 86400000000) END AS days
  FROM job_requisitions r JOIN applications a ON a.requisition_id = r.id
  WHERE r.status = 'filled' AND r.opened_at IS NOT NULL AND a.status = 'hired'
), x AS (SELECT y, q, days, row_number() OVER (PARTITION BY y, q ORDER BY days) AS rn, count(*) OVER (PARTITION BY y, q) AS n,
                sum(days) OVER (PARTITION BY y, q) AS s FROM f)
SELECT y AS year, q AS quarter, y || '-Q' || q AS period, max(n) AS filled_requisitions,
       sign(max(s)) * ((20 * abs(max(s)) + max(n)) // (2 * max(n))) / 10.0 AS avg_days_to_fill,
       max(CASE WHEN rn = n // 2 THEN days END) AS median_days
FROM x GROUP BY y, q
