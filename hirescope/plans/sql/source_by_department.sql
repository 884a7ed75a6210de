-- Hire rate per (department, source) with at least 20 applications.
SELECT min(r.department) AS department, a.source, count(*) AS total_applications,
       count(*) FILTER (WHERE a.status = 'hired') AS total_hires,
       ((2000 * count(*) FILTER (WHERE a.status = 'hired') + count(*)) // (2 * count(*))) / 10.0 AS hire_rate_pct
FROM applications a JOIN job_requisitions r ON a.requisition_id = r.id WHERE r.department IS NOT NULL
GROUP BY lower(strip_accents(rtrim(r.department))), a.source HAVING count(*) >= 20
