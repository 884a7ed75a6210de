-- Hired applications without an accepted offer.
SELECT id FROM applications a WHERE status = 'hired'
  AND NOT EXISTS (SELECT 1 FROM offers o WHERE o.application_id = a.id AND o.status = 'accepted')
