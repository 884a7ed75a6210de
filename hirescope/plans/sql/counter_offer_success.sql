-- Compensation-declined first offers paired with second offers of the same application.
WITH p AS (
  SELECT v2.status AS s2, CAST(round(v2.base_salary * 100) AS HUGEINT) - CAST(round(v1.base_salary * 100) AS HUGEINT) AS d,
         CAST(round(v1.base_salary * 100) AS HUGEINT) AS b
  FROM offers v1 JOIN offers v2 ON v1.application_id = v2.application_id
  WHERE v1.offer_version = 1 AND v1.status = 'declined' AND v1.decline_reason = 'compensation' AND v2.offer_version = 2
), q AS (
  SELECT *, CASE WHEN b = 0 THEN NULL ELSE sign(d) * sign(b) * ((2000 * abs(d) + abs(b)) // (2 * abs(b))) END AS tenths FROM p
)
SELECT count(*) AS total_counter_offers,
       count(*) FILTER (WHERE s2 = 'accepted') AS v2_accepted,
       count(*) FILTER (WHERE s2 = 'declined') AS v2_declined,
       count(*) FILTER (WHERE s2 = 'expired') AS v2_expired,
       ((2000 * count(*) FILTER (WHERE s2 = 'accepted') + count(*)) // (2 * nullif(count(*), 0))) / 10.0 AS counter_offer_acceptance_rate_pct,
       (sign(sum(d)) * ((2 * abs(sum(d)) + 100 * count(*)) // (200 * nullif(count(*), 0))))::DOUBLE AS avg_salary_increase_dollars,
       (sign(sum(tenths)) * ((2 * 10 * abs(sum(tenths)) + 10 * count(tenths)) // (20 * nullif(count(tenths), 0)))) / 10.0 AS avg_salary_increase_pct
FROM q
