-- All offers of the smallest application with an accepted second offer.
WITH x AS (SELECT min(application_id) AS id FROM offers WHERE offer_version = 2 AND status = 'accepted')
SELECT c.first_name, c.last_name, r.title, r.department, o.offer_version, o.status, o.base_salary, o.decline_reason,
       o.offer_sent_at, o.offer_responded_at
FROM offers o JOIN x ON o.application_id = x.id JOIN applications a ON o.application_id = a.id
JOIN candidates c ON a.candidate_id = c.id JOIN job_requisitions r ON a.requisition_id = r.id
