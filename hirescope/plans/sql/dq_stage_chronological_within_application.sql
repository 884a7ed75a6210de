-- Applications whose stored positions differ from the entry order (ties by row id).
SELECT DISTINCT application_id FROM (
  SELECT application_id, stage_order, row_number() OVER (PARTITION BY application_id ORDER BY entered_at, id) AS rn
  FROM pipeline_stages) WHERE stage_order <> rn
