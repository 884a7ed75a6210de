-- Applications per source with share.
WITH g AS (SELECT source, count(*) AS n FROM applications GROUP BY 1)
SELECT source, n AS count, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct FROM g
