-- Per stage: distinct applications present, share of all applications, advanced and dropped off.
WITH s AS (
  SELECT stage_name, application_id, max(CASE WHEN outcome = 'advanced' THEN 1 ELSE 0 END) AS adv
  FROM pipeline_stages
  WHERE stage_name IN ('applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired')
  GROUP BY stage_name, application_id
), c AS (
  SELECT stage_name, count(*) AS at_stage, sum(adv) AS advanced FROM s GROUP BY stage_name
), tot AS (SELECT count(*) AS n FROM applications)
SELECT CAST(list_position(['applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired'], stage_name) AS INTEGER) AS stage_order,
       stage_name, at_stage AS applications_at_stage,
       ((2000 * at_stage + n) // (2 * nullif(n, 0))) / 10.0 AS pct_of_all_applicants,
       advanced AS applications_advanced,
       ((2000 * advanced + at_stage) // (2 * at_stage)) / 10.0 AS advance_rate_pct,
       ((2000 * (at_stage - advanced) + at_stage) // (2 * at_stage)) / 10.0 AS drop_off_rate_pct
FROM c, tot
