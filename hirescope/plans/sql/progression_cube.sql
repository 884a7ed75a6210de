WITH countries AS (
  SELECT id, min(min(location_country)) OVER (PARTITION BY lower(strip_accents(rtrim(min(location_country))))) AS location_country
  FROM candidates GROUP BY id
), departments AS (
  SELECT id, min(min(department)) OVER (PARTITION BY lower(strip_accents(rtrim(min(department))))) AS department
  FROM job_requisitions GROUP BY id
), facts AS (
  SELECT source, location_country, department, status = 'hired' AS hired,
         applications.id IN (SELECT application_id FROM pipeline_stages WHERE stage_name = 'recruiter_screen') AS screen,
         applications.id IN (SELECT application_id FROM pipeline_stages WHERE stage_name = 'panel_interview') AS panel,
         applications.id IN (SELECT application_id FROM pipeline_stages WHERE stage_name = 'offer') AS offer
  FROM applications LEFT JOIN countries ON countries.id = candidate_id LEFT JOIN departments ON departments.id = requisition_id
)
SELECT concat_ws(',', CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(location_country) = 0 THEN 'location_country' END,
                 CASE WHEN grouping(department) = 0 THEN 'department' END) AS grouped_by,
       source, location_country, department, count(*) AS total_applications,
       ((2000 * count(*) FILTER (screen) + count(*)) // (2 * count(*))) / 10.0 AS pct_reach_recruiter_screen,
       ((2000 * count(*) FILTER (panel) + count(*)) // (2 * count(*))) / 10.0 AS pct_reach_panel_interview,
       ((2000 * count(*) FILTER (offer) + count(*)) // (2 * count(*))) / 10.0 AS pct_reach_offer,
       ((2000 * count(*) FILTER (hired) + count(*)) // (2 * count(*))) / 10.0 AS pct_hired
FROM facts GROUP BY CUBE (source, location_country, department)
