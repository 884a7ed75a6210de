-- The normal distribution is integrated by Simpson's rule, since SQL has no error function.
WITH closed AS (
  SELECT source = 'employee_referral' AS referral, applied_at < TIMESTAMP '2024-07-01' AS earlier, CAST(status = 'hired' AS INT) AS hired
  FROM applications WHERE status IN ('hired', 'rejected', 'withdrawn')
), rates AS (
  SELECT avg(hired) FILTER (referral AND earlier) AS a, avg(hired) FILTER (referral AND NOT earlier) AS b,
         avg(hired) FILTER (NOT referral AND earlier) AS c, avg(hired) FILTER (NOT referral AND NOT earlier) AS d,
         count(*) FILTER (referral AND earlier) AS na, count(*) FILTER (referral AND NOT earlier) AS nb,
         count(*) FILTER (NOT referral AND earlier) AS nc, count(*) FILTER (NOT referral AND NOT earlier) AS nd FROM closed
), effects AS (
  SELECT a, b, c, d, (b - a) - (d - c) AS effect,
         sqrt(a * (1 - a) / na + b * (1 - b) / nb + c * (1 - c) / nc + d * (1 - d) / nd) AS error FROM rates
)
SELECT a, b, c, d, effect, error, CASE WHEN error > 0 THEN (
  SELECT 1 - 2 * sum(CASE WHEN i IN (0, 1000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END * exp(-pow(abs(effect / error) * i / 1000, 2) / 2))
         * abs(effect / error) / 3000 / sqrt(2 * pi()) FROM range(1001) steps(i)) END AS p_value FROM effects
