-- Row count of each table.
SELECT 'job_requisitions' AS tbl, count(*) AS rows_left FROM job_requisitions UNION ALL
SELECT 'candidates', count(*) FROM candidates UNION ALL SELECT 'applications', count(*) FROM applications UNION ALL
SELECT 'pipeline_stages', count(*) FROM pipeline_stages UNION ALL SELECT 'offers', count(*) FROM offers
