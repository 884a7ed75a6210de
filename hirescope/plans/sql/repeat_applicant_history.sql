-- Applications of the smallest candidate id with at least three applications.
WITH c AS (SELECT min(candidate_id) AS cid FROM (SELECT candidate_id FROM applications GROUP BY 1 HAVING count(*) >= 3))
SELECT ca.first_name, ca.last_name, ca.email, r.req_code, r.title, r.department, a.source, a.status, a.applied_at
FROM applications a JOIN c ON a.candidate_id = c.cid JOIN candidates ca ON a.candidate_id = ca.id JOIN job_requisitions r ON a.requisition_id = r.id
