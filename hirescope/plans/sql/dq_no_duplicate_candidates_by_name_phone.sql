-- Candidates sharing first name, last name and phone under the text comparison.
SELECT min(first_name) AS first_name, min(last_name) AS last_name, min(phone) AS phone, count(*) AS candidates
FROM candidates WHERE phone IS NOT NULL
GROUP BY lower(strip_accents(rtrim(first_name))), lower(strip_accents(rtrim(last_name))), lower(strip_accents(rtrim(phone)))
HAVING count(*) > 1
