-- Headcount of filled requisitions beside hired applications.
SELECT (SELECT sum(headcount) FROM job_requisitions WHERE status = 'filled') AS max_allowed_hires,
       (SELECT count(*) FROM applications WHERE status = 'hired') AS actual_hires
