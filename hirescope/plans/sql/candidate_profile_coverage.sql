-- Share of candidates with a profile link.
SELECT count(*) AS total, sum(CASE WHEN linkedin_url IS NOT NULL THEN 1 ELSE 0 END) AS has_linkedin,
       ((2000 * sum(CASE WHEN linkedin_url IS NOT NULL THEN 1 ELSE 0 END) + count(*)) // (2 * nullif(count(*), 0))) / 10.0 AS pct_with_linkedin
FROM candidates
