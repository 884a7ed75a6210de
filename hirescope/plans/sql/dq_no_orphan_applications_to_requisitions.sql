-- Applications whose requisition does not exist.
SELECT id, requisition_id FROM applications a WHERE NOT EXISTS (SELECT 1 FROM job_requisitions r WHERE r.id = a.requisition_id)
