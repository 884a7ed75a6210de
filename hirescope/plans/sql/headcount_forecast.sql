WITH rates AS (
  SELECT stage_name, avg(CAST(status = 'hired' AS INT)) AS rate
  FROM applications JOIN (SELECT DISTINCT application_id, stage_name FROM pipeline_stages) ON application_id = id
  WHERE status IN ('hired', 'rejected', 'withdrawn') GROUP BY stage_name
), standing AS (
  SELECT DISTINCT ON (application_id) application_id, stage_name FROM pipeline_stages
  ORDER BY application_id, stage_order DESC NULLS LAST, entered_at DESC NULLS LAST, id DESC
), counted AS (
  SELECT requisition_id, count(*) FILTER (status = 'hired') AS hires, count(*) FILTER (status = 'active') AS active,
         sum(coalesce(rate, 0)) FILTER (status = 'active') AS expected
  FROM applications LEFT JOIN standing ON application_id = id
  LEFT JOIN rates ON rates.stage_name = coalesce(standing.stage_name, 'applied') GROUP BY requisition_id
)
SELECT id AS requisition_id, headcount, coalesce(hires, 0) AS hires, coalesce(active, 0) AS active_applications,
       coalesce(expected, 0) AS expected_hires, headcount - coalesce(hires, 0) - coalesce(expected, 0) AS expected_gap
FROM job_requisitions LEFT JOIN counted ON requisition_id = id WHERE status = 'open'
