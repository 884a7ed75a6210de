-- Stage rows whose application does not exist.
SELECT id, application_id FROM pipeline_stages s WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.id = s.application_id)
