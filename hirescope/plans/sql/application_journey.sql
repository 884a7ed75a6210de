-- Stage history of the smallest hired application with stages.
WITH a AS (SELECT min(id) AS id FROM applications WHERE status = 'hired' AND id IN (SELECT application_id FROM pipeline_stages))
SELECT stage_order, stage_name, entered_at, exited_at, outcome, scorecard_rating FROM pipeline_stages, a WHERE application_id = a.id
