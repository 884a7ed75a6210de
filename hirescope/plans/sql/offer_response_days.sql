-- Days from first offer sent to response per outcome: count, exact mean, floor-rank quartiles.
WITH d AS (
  SELECT status, CASE WHEN epoch_us(offer_responded_at) - epoch_us(offer_sent_at) >= 0
                      THEN (epoch_us(offer_responded_at) - epoch_us(offer_sent_at)) // 86400000000
                      ELSE -((epoch_us(offer_sent_at) - epoch_us(offer_responded_at)) // 86400000000) END AS days
  FROM offers WHERE offer_version = 1 AND offer_sent_at IS NOT NULL AND offer_responded_at IS NOT NULL
    AND offer_responded_at >= offer_sent_at
), x AS (SELECT status, days, row_number() OVER (PARTITION BY status ORDER BY days) AS rn,
                count(*) OVER (PARTITION BY status) AS n, sum(days) OVER (PARTITION BY status) AS s FROM d)
SELECT status, max(n) AS responded_offers, sign(max(s)) * ((20 * abs(max(s)) + max(n)) // (2 * max(n))) / 10.0 AS avg_days,
       max(CASE WHEN rn = n // 4 THEN days END) AS p25_days, max(CASE WHEN rn = n // 2 THEN days END) AS median_days,
       max(CASE WHEN rn = (3 * n) // 4 THEN days END) AS p75_days
FROM x GROUP BY status
