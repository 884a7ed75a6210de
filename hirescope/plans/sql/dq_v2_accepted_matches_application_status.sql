-- Accepted second offers on rejected or withdrawn applications.
SELECT o.id AS offer_id, o.application_id, a.status AS application_status
FROM offers o JOIN applications a ON o.application_id = a.id
WHERE o.offer_version = 2 AND o.status = 'accepted' AND a.status IN ('rejected', 'withdrawn')
