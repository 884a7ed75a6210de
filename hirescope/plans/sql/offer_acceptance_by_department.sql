-- First-offer acceptance per department with at least ten first offers.
SELECT min(r.department) AS department, count(*) AS total_offers, count(*) FILTER (WHERE o.status = 'accepted') AS accepted,
       count(*) FILTER (WHERE o.status = 'declined') AS declined,
       ((2000 * count(*) FILTER (WHERE o.status = 'accepted') + count(*)) // (2 * count(*))) / 10.0 AS acceptance_rate_pct
FROM offers o JOIN applications a ON o.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
WHERE o.offer_version = 1 AND r.department IS NOT NULL
GROUP BY lower(strip_accents(rtrim(r.department))) HAVING count(*) >= 10
