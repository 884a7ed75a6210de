-- Second offers sent at or before the first offer's response.
SELECT v1.id AS v1_id, v2.id AS v2_id, v1.offer_responded_at AS v1_responded_at, v2.offer_sent_at AS v2_sent_at
FROM offers v1 JOIN offers v2 ON v1.application_id = v2.application_id
WHERE v1.offer_version = 1 AND v2.offer_version = 2 AND v2.offer_sent_at <= v1.offer_responded_at
