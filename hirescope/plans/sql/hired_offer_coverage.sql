-- Hired applications and those with an accepted first offer.
SELECT count(DISTINCT a.id) AS hired_apps,
       count(DISTINCT CASE WHEN a.id IN (SELECT application_id FROM offers WHERE offer_version = 1 AND status = 'accepted') THEN a.id END) AS with_v1_accepted
FROM applications a WHERE a.status = 'hired'
