-- Applications with the department and seniority of their requisition.
SELECT a.id AS application_id, a.candidate_id, a.requisition_id, a.status, a.applied_at, r.department, r.seniority_level
FROM applications a JOIN job_requisitions r ON a.requisition_id = r.id
