-- Each day's waiting visits are counted afresh from the visits themselves.
WITH visits AS (
  SELECT stage_name, CAST(entered_at AS DATE) AS begun, CAST(exited_at AS DATE) AS ended FROM pipeline_stages
  WHERE entered_at IS NOT NULL AND NOT coalesce(exited_at < entered_at, false)
), calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(begun) FROM visits), DATE '2025-10-31', INTERVAL 1 DAY)) AS DATE) AS day
), per_day AS (
  SELECT begun, ended, stage_name, count(*) AS n FROM visits GROUP BY ALL
)
SELECT day, stage_name, CAST(coalesce(sum(n) FILTER (begun = day), 0) AS BIGINT) AS entered,
       CAST(coalesce(sum(n) FILTER (ended = day), 0) AS BIGINT) AS exited,
       CAST(coalesce(sum(n) FILTER (begun <= day AND (ended IS NULL OR ended > day)), 0) AS BIGINT) AS waiting
FROM calendar CROSS JOIN per_day GROUP BY day, stage_name
