-- Applications dated before their requisition opened.
SELECT a.id, a.requisition_id, a.applied_at, r.opened_at FROM applications a JOIN job_requisitions r ON a.requisition_id = r.id
WHERE a.applied_at < r.opened_at
