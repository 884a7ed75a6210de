-- Funnel per requisition seniority, against each level's applications.
WITH a AS (
  SELECT ap.id AS application_id, r.seniority_level FROM applications ap JOIN job_requisitions r ON ap.requisition_id = r.id
  WHERE r.seniority_level IS NOT NULL
), tot AS (SELECT seniority_level, count(*) AS total FROM a GROUP BY seniority_level),
s AS (
  SELECT a.seniority_level, ps.stage_name, count(DISTINCT ps.application_id) AS at_stage,
         count(DISTINCT CASE WHEN ps.outcome = 'advanced' THEN ps.application_id END) AS adv
  FROM pipeline_stages ps JOIN a ON ps.application_id = a.application_id GROUP BY a.seniority_level, ps.stage_name
)
SELECT s.seniority_level, CAST(list_position(['applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired'], stage_name) AS INTEGER) AS stage_order, stage_name,
       total AS total_seniority_applications, at_stage AS applications_at_stage,
       ((2000 * at_stage + total) // (2 * total)) / 10.0 AS pct_of_seniority_applicants,
       ((2000 * adv + at_stage) // (2 * at_stage)) / 10.0 AS advance_rate_pct
FROM s JOIN tot ON s.seniority_level = tot.seniority_level
