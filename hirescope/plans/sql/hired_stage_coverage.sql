-- Hired applications and those with a hired stage.
SELECT count(DISTINCT a.id) AS hired_apps,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM pipeline_stages ps WHERE ps.application_id = a.id AND ps.stage_name = 'hired') THEN a.id END) AS reached_hired_stage
FROM applications a WHERE a.status = 'hired'
