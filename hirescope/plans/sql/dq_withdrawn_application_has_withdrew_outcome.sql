-- Withdrawn applications without a withdrew outcome.
SELECT id FROM applications a WHERE status = 'withdrawn'
  AND NOT EXISTS (SELECT 1 FROM pipeline_stages s WHERE s.application_id = a.id AND s.outcome = 'withdrew')
