-- Active applications with a terminal outcome.
SELECT id FROM applications a WHERE status = 'active'
  AND EXISTS (SELECT 1 FROM pipeline_stages s WHERE s.application_id = a.id AND s.outcome IN ('hired', 'rejected', 'withdrew'))
