-- Accepted offers without a response time.
SELECT id, application_id, offer_version FROM offers WHERE status = 'accepted' AND offer_responded_at IS NULL
