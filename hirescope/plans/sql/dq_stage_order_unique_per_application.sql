-- Repeated (application, position) pairs.
SELECT application_id, stage_order, count(*) AS stages FROM pipeline_stages GROUP BY 1, 2 HAVING count(*) > 1
