-- Filled requisitions without a closing time.
SELECT id, req_code FROM job_requisitions WHERE status = 'filled' AND closed_at IS NULL
