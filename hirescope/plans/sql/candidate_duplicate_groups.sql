-- Ten largest name-and-company groups.
SELECT min(first_name) AS first_name, min(last_name) AS last_name, min(current_company) AS current_company, count(*) AS appearances
FROM candidates
GROUP BY lower(strip_accents(rtrim(first_name))), lower(strip_accents(rtrim(last_name))), lower(strip_accents(rtrim(current_company)))
HAVING count(*) > 1
ORDER BY appearances DESC, first_name NULLS FIRST, last_name NULLS FIRST, current_company NULLS FIRST LIMIT 10
