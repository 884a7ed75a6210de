-- Members of the smallest duplicate name-and-company group that has a company.
WITH k AS (
  SELECT lower(strip_accents(rtrim(first_name))) AS f, lower(strip_accents(rtrim(last_name))) AS l,
         lower(strip_accents(rtrim(current_company))) AS c, min(first_name) AS mf, min(last_name) AS ml, min(current_company) AS mc
  FROM candidates GROUP BY 1, 2, 3 HAVING count(*) > 1 AND min(current_company) IS NOT NULL
  ORDER BY mf, ml, mc LIMIT 1
)
SELECT id, first_name, last_name, email, phone, current_company FROM candidates, k
WHERE lower(strip_accents(rtrim(first_name))) = k.f AND lower(strip_accents(rtrim(last_name))) = k.l
  AND lower(strip_accents(rtrim(current_company))) = k.c
