-- Hired applications without a hired stage.
SELECT id FROM applications a WHERE status = 'hired'
  AND NOT EXISTS (SELECT 1 FROM pipeline_stages s WHERE s.application_id = a.id AND s.stage_name = 'hired')
