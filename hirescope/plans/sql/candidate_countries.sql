-- Candidates per country with share.
WITH g AS (SELECT min(location_country) AS location_country, count(*) AS n FROM candidates GROUP BY lower(strip_accents(rtrim(location_country))))
SELECT location_country, n AS count, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct FROM g
