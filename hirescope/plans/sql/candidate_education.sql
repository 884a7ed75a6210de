-- Candidates per education level with share.
WITH g AS (SELECT highest_education_level, count(*) AS n FROM candidates GROUP BY 1)
SELECT highest_education_level, n AS count, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct FROM g
