-- Requisitions per status.
SELECT status, count(*) AS count FROM job_requisitions GROUP BY status
