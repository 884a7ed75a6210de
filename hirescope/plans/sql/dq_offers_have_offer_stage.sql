-- Offers whose application never had an offer stage.
SELECT id, application_id FROM offers o
WHERE NOT EXISTS (SELECT 1 FROM pipeline_stages s WHERE s.application_id = o.application_id AND s.stage_name = 'offer')
