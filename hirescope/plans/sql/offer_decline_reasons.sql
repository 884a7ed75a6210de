-- Declines of every version per reason.
WITH c AS (SELECT coalesce(decline_reason, 'not_specified') AS decline_reason, count(*) AS n FROM offers WHERE status = 'declined' GROUP BY 1)
SELECT decline_reason, n AS decline_count, ((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 10.0 AS pct_of_all_declines FROM c
