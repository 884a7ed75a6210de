-- Offers per status and version.
SELECT status, offer_version, count(*) AS count FROM offers GROUP BY 1, 2
