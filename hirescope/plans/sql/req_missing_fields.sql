-- Requisitions lacking a department or a hiring manager.
SELECT count(*) AS total, sum(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS missing_dept,
       sum(CASE WHEN hiring_manager_name IS NULL THEN 1 ELSE 0 END) AS missing_hm FROM job_requisitions
