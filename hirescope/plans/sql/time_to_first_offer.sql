-- Days from application to first offer sent per department: count, exact mean, floor-rank quartiles.
WITH d AS (
  SELECT lower(strip_accents(rtrim(r.department))) AS k, r.department,
         CASE WHEN epoch_us(o.offer_sent_at) - epoch_us(a.applied_at) >= 0
              THEN (epoch_us(o.offer_sent_at) - epoch_us(a.applied_at)) // 86400000000
              ELSE -((epoch_us(a.applied_at) - epoch_us(o.offer_sent_at)) // 86400000000) END AS days
  FROM offers o JOIN applications a ON o.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
  WHERE o.offer_version = 1 AND o.offer_sent_at IS NOT NULL AND r.department IS NOT NULL
), x AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY days) AS rn, count(*) OVER (PARTITION BY k) AS n,
                sum(days) OVER (PARTITION BY k) AS s FROM d)
SELECT min(department) AS department, max(n) AS offers_sent,
       sign(max(s)) * ((20 * abs(max(s)) + max(n)) // (2 * max(n))) / 10.0 AS avg_days,
       max(CASE WHEN rn = n // 4 THEN days END) AS p25_days, max(CASE WHEN rn = n // 2 THEN days END) AS median_days,
       max(CASE WHEN rn = (3 * n) // 4 THEN days END) AS p75_days
FROM x GROUP BY k
