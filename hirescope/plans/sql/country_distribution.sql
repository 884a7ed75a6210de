-- Applications per candidate country.
WITH g AS (
  SELECT min(c.location_country) AS location_country, count(*) AS n FROM applications a JOIN candidates c ON a.candidate_id = c.id
  WHERE c.location_country IS NOT NULL GROUP BY lower(strip_accents(rtrim(c.location_country)))
)
SELECT location_country, n AS total_applications, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct_of_pipeline FROM g
