-- Outcome share of stage rows within each stage.
WITH c AS (
  SELECT stage_name, outcome, count(*) AS n FROM pipeline_stages
  WHERE outcome IS NOT NULL AND list_position(['applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired'], stage_name) IS NOT NULL GROUP BY stage_name, outcome
)
SELECT CAST(list_position(['applied','recruiter_screen','hiring_manager_screen','technical_assessment','take_home_assignment','panel_interview','executive_interview','background_check','offer','hired'], stage_name) AS INTEGER) AS stage_order, stage_name, outcome, n AS count,
       ((2000 * n + sum(n) OVER (PARTITION BY stage_name)) // (2 * sum(n) OVER (PARTITION BY stage_name))) / 10.0 AS pct_of_stage
FROM c
