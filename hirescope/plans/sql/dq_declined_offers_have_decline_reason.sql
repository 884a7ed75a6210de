-- Declined offers without a reason.
SELECT id, application_id, offer_version FROM offers WHERE status = 'declined' AND decline_reason IS NULL
