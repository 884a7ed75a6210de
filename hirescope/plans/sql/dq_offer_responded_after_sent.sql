-- Offers answered before they were sent.
SELECT id, offer_sent_at, offer_responded_at FROM offers WHERE offer_responded_at < offer_sent_at
