-- Other applications carrying a referrer.
SELECT id, source, referral_employee_name FROM applications WHERE source <> 'employee_referral' AND referral_employee_name IS NOT NULL
