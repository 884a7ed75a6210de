-- Final stage rows (largest position, ties kept) per application status.
WITH f AS (
  SELECT ps.* FROM pipeline_stages ps
  JOIN (SELECT application_id, max(stage_order) AS m FROM pipeline_stages GROUP BY 1) x
    ON ps.application_id = x.application_id AND ps.stage_order = x.m
)
SELECT a.status, count(*) AS total_final_stages, count(*) FILTER (WHERE f.exited_at IS NULL) AS final_stages_null_exit
FROM f JOIN applications a ON f.application_id = a.id GROUP BY a.status
