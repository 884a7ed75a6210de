-- Offers whose application does not exist.
SELECT id, application_id FROM offers o WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.id = o.application_id)
