-- Requisitions per recruiter by status, twenty busiest.
SELECT min(recruiter_name) AS recruiter_name, count(*) AS total_reqs, count(*) FILTER (WHERE status = 'open') AS open_reqs,
       count(*) FILTER (WHERE status = 'on_hold') AS on_hold_reqs, count(*) FILTER (WHERE status = 'filled') AS filled_reqs,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_reqs
FROM job_requisitions WHERE recruiter_name IS NOT NULL GROUP BY lower(strip_accents(rtrim(recruiter_name)))
ORDER BY total_reqs DESC, recruiter_name LIMIT 20
