-- Filled requisitions with no hire.
SELECT id, req_code FROM job_requisitions r WHERE status = 'filled'
  AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.requisition_id = r.id AND a.status = 'hired')
