-- Referral applications without a referrer.
SELECT id FROM applications WHERE source = 'employee_referral' AND referral_employee_name IS NULL
