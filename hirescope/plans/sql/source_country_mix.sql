-- Country share within each source.
WITH g AS (
  SELECT a.source, min(c.location_country) AS location_country, count(*) AS n
  FROM applications a JOIN candidates c ON a.candidate_id = c.id WHERE c.location_country IS NOT NULL
  GROUP BY a.source, lower(strip_accents(rtrim(c.location_country)))
)
SELECT source, location_country, n AS applications,
       ((2000 * n + sum(n) OVER (PARTITION BY source)) // (2 * sum(n) OVER (PARTITION BY source))) / 10.0 AS pct_of_source FROM g
