-- Offers sent before the application's offer stage began, per (offer, stage row).
SELECT o.id AS offer_id, s.id AS stage_id, o.offer_sent_at, s.entered_at
FROM offers o JOIN pipeline_stages s ON s.application_id = o.application_id AND s.stage_name = 'offer'
WHERE o.offer_sent_at < s.entered_at
