-- First-offer outcome counts and rates.
SELECT count(*) AS total_v1_offers, count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'declined') AS declined, count(*) FILTER (WHERE status = 'expired') AS expired,
       count(*) FILTER (WHERE status = 'rescinded') AS rescinded, count(*) FILTER (WHERE status = 'sent') AS pending,
       ((2000 * count(*) FILTER (WHERE status = 'accepted') + count(*)) // (2 * nullif(count(*), 0))) / 10.0 AS acceptance_rate_pct,
       ((2000 * count(*) FILTER (WHERE status = 'declined') + count(*)) // (2 * nullif(count(*), 0))) / 10.0 AS decline_rate_pct
FROM offers WHERE offer_version = 1
