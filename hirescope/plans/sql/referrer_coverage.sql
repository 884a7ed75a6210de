-- Applications with and without a referrer name per source.
SELECT source, count(referral_employee_name) AS with_referral, count(*) - count(referral_employee_name) AS without_referral
FROM applications GROUP BY source
