-- Per source over applications left-joined to offers of every version (fan-out counted).
SELECT a.source, count(*) AS total_applications,
       count(*) FILTER (WHERE a.status = 'hired') AS total_hires,
       ((2000 * count(*) FILTER (WHERE a.status = 'hired') + count(*)) // (2 * count(*))) / 10.0 AS hire_rate_pct,
       count(DISTINCT o.id) AS total_offers,
       count(DISTINCT CASE WHEN o.status = 'accepted' THEN o.id END) AS accepted_offers,
       ((2000 * count(DISTINCT CASE WHEN o.status = 'accepted' THEN o.id END) + count(DISTINCT o.id))
         // (2 * nullif(count(DISTINCT o.id), 0))) / 10.0 AS offer_acceptance_rate_pct
FROM applications a LEFT JOIN offers o ON o.application_id = a.id
GROUP BY a.source
