-- Rejected applications without a rejected outcome.
SELECT id FROM applications a WHERE status = 'rejected'
  AND NOT EXISTS (SELECT 1 FROM pipeline_stages s WHERE s.application_id = a.id AND s.outcome = 'rejected')
