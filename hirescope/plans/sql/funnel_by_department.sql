-- Funnel per department (text compared ignoring case, accents, trailing spaces), departments with >= 10 applications.
WITH a AS (
  SELECT ap.id AS application_id, lower(strip_accents(rtrim(r.department))) AS k, r.department
  FROM applications ap JOIN job_requisitions r ON ap.requisition_id = r.id WHERE r.department IS NOT NULL
), tot AS (SELECT k, min(department) AS department, count(*) AS total FROM a GROUP BY k HAVING count(*) >= 10),
s AS (
  SELECT a.k, ps.stage_name, count(DISTINCT ps.application_id) AS at_stage,
         count(DISTINCT CASE WHEN ps.outcome = 'advanced' THEN ps.application_id END) AS adv
  FROM pipeline_stages ps JOIN a ON ps.application_id = a.application_id GROUP BY a.k, ps.stage_name
)
SELECT tot.department,
       CAST(list_position(['applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired'], stage_name) AS INTEGER) AS stage_order,
       stage_name, tot.total AS total_dept_applications, at_stage AS applications_at_stage,
       ((2000 * at_stage + total) // (2 * total)) / 10.0 AS pct_of_dept_applicants,
       ((2000 * adv + at_stage) // (2 * at_stage)) / 10.0 AS advance_rate_pct
FROM s JOIN tot ON s.k = tot.k
