-- Applications with no offer stage, with seniority and band.
SELECT a.id AS application_id, a.status, r.seniority_level, r.salary_range_min, r.salary_range_max
FROM applications a JOIN job_requisitions r ON a.requisition_id = r.id
WHERE NOT EXISTS (SELECT 1 FROM pipeline_stages ps WHERE ps.application_id = a.id AND ps.stage_name = 'offer')
