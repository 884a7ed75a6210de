-- Stage rows per stage name.
SELECT stage_name, count(*) AS reached FROM pipeline_stages GROUP BY 1
