-- Open requisitions without a department.
SELECT id, req_code FROM job_requisitions WHERE status = 'open' AND department IS NULL
