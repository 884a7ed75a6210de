-- First-offer acceptance per location_country with at least ten first offers.
SELECT min(c.location_country) AS location_country, count(*) AS total_offers, count(*) FILTER (WHERE o.status = 'accepted') AS accepted,
       count(*) FILTER (WHERE o.status = 'declined') AS declined,
       ((2000 * count(*) FILTER (WHERE o.status = 'accepted') + count(*)) // (2 * count(*))) / 10.0 AS acceptance_rate_pct
FROM offers o JOIN applications a ON o.application_id = a.id JOIN candidates c ON a.candidate_id = c.id
WHERE o.offer_version = 1 AND c.location_country IS NOT NULL
GROUP BY lower(strip_accents(rtrim(c.location_country))) HAVING count(*) >= 10
