-- Requisitions per recruiter and department, thirty largest.
SELECT min(recruiter_name) AS recruiter_name, min(department) AS department, count(*) AS total_reqs,
       count(*) FILTER (WHERE status = 'open') AS open_reqs, count(*) FILTER (WHERE status = 'filled') AS filled_reqs
FROM job_requisitions WHERE recruiter_name IS NOT NULL AND department IS NOT NULL
GROUP BY lower(strip_accents(rtrim(recruiter_name))), lower(strip_accents(rtrim(department)))
ORDER BY total_reqs DESC, recruiter_name, department LIMIT 30
