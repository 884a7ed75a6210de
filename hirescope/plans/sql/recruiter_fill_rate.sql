-- Filled share of closed requisitions per recruiter with at least five closed.
SELECT min(recruiter_name) AS recruiter_name, count(*) FILTER (WHERE status IN ('filled', 'cancelled')) AS closed_reqs,
       count(*) FILTER (WHERE status = 'filled') AS filled_reqs, count(*) FILTER (WHERE status = 'cancelled') AS cancelled_reqs,
       ((2000 * count(*) FILTER (WHERE status = 'filled') + count(*) FILTER (WHERE status IN ('filled', 'cancelled')))
         // (2 * count(*) FILTER (WHERE status IN ('filled', 'cancelled')))) / 10.0 AS fill_rate_pct
FROM job_requisitions WHERE recruiter_name IS NOT NULL GROUP BY lower(strip_accents(rtrim(recruiter_name)))
HAVING count(*) FILTER (WHERE status IN ('filled', 'cancelled')) >= 5
