-- Offer-stage rows with their application and requisition band.
SELECT ps.application_id, ps.id AS stage_id, a.status, r.seniority_level, r.salary_range_min, r.salary_range_max,
       ps.entered_at AS offer_entered_at, ps.exited_at AS offer_exited_at
FROM pipeline_stages ps JOIN applications a ON ps.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
WHERE ps.stage_name = 'offer'
