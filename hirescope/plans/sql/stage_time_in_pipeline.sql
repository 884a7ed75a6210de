WITH last_visit AS (
  SELECT DISTINCT ON (application_id) application_id, entered_at FROM pipeline_stages
  ORDER BY application_id, stage_order DESC NULLS LAST, entered_at DESC NULLS LAST
), timed AS (
  SELECT status, source, date_sub('day', applied_at, entered_at) AS days FROM applications JOIN last_visit ON application_id = id
), sorted AS (
  SELECT status, source, count(*) AS n, sum(days) AS total, list(days ORDER BY days) AS days FROM timed WHERE days IS NOT NULL GROUP BY ALL
)
SELECT status, source, n AS applications, CAST(sign(total) * ((20 * abs(total) + n) // (2 * n)) AS DOUBLE) / 10 AS avg_days,
       days[nullif(n // 4, 0)] AS p25_days, days[nullif(n // 2, 0)] AS median_days, days[nullif(3 * n // 4, 0)] AS p75_days FROM sorted
