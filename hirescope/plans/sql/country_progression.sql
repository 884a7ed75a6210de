-- An application weighs the product of its visits to the three milestones, each counted as one at least.
WITH visits AS (
  PIVOT (SELECT application_id, stage_name FROM pipeline_stages)
  ON stage_name IN ('recruiter_screen', 'panel_interview', 'offer') USING count(*) GROUP BY application_id
), weighed AS (
  SELECT applications.*, recruiter_screen, panel_interview, offer,
         greatest(1, recruiter_screen) * greatest(1, panel_interview) * greatest(1, offer) AS weight
  FROM applications LEFT JOIN visits ON application_id = id
)
SELECT min(location_country) AS location_country, CAST(sum(weight) AS BIGINT) AS total_applications,
       ((2000 * count(*) FILTER (recruiter_screen > 0) + sum(weight)) // (2 * sum(weight))) / 10.0 AS pct_reach_recruiter_screen,
       ((2000 * count(*) FILTER (panel_interview > 0) + sum(weight)) // (2 * sum(weight))) / 10.0 AS pct_reach_panel_interview,
       ((2000 * count(*) FILTER (offer > 0) + sum(weight)) // (2 * sum(weight))) / 10.0 AS pct_reach_offer,
       ((2000 * coalesce(sum(weight) FILTER (status = 'hired'), 0) + sum(weight)) // (2 * sum(weight))) / 10.0 AS pct_hired
FROM weighed JOIN candidates ON candidates.id = candidate_id WHERE location_country IS NOT NULL GROUP BY lower(strip_accents(rtrim(location_country))) HAVING sum(weight) >= 100
