-- Histogram of applications per applying candidate.
WITH p AS (SELECT candidate_id, count(*) AS c FROM applications GROUP BY 1), h AS (SELECT c, count(*) AS n FROM p GROUP BY c)
SELECT c AS app_count, n AS num_candidates, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct FROM h
