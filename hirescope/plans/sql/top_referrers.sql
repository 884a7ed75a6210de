-- Referrers with at least three referrals, by hires then referrals then name.
WITH g AS (
  SELECT min(referral_employee_name) AS referrer, count(*) AS total_referrals, count(*) FILTER (WHERE status = 'hired') AS hires
  FROM applications WHERE source = 'employee_referral' AND referral_employee_name IS NOT NULL
  GROUP BY lower(strip_accents(rtrim(referral_employee_name))) HAVING count(*) >= 3
)
SELECT referrer, total_referrals, hires, ((2000 * hires + total_referrals) // (2 * total_referrals)) / 10.0 AS hire_rate_pct
FROM g ORDER BY hires DESC, total_referrals DESC, referrer LIMIT 20
