-- Stage visits entered before their application.
SELECT s.id, s.application_id, s.entered_at, a.applied_at FROM pipeline_stages s JOIN applications a ON s.application_id = a.id
WHERE s.entered_at < a.applied_at
