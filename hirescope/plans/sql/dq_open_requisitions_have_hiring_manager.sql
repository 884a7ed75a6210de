-- Open requisitions without a hiring manager.
SELECT id, req_code FROM job_requisitions WHERE status = 'open' AND hiring_manager_name IS NULL
