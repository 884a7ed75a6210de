-- Requisitions per department under the text comparison; NULL is its own group.
SELECT min(department) AS department, count(*) AS count FROM job_requisitions GROUP BY lower(strip_accents(rtrim(department)))
