-- Requisition codes used more than once.
SELECT min(req_code) AS req_code, count(*) AS requisitions FROM job_requisitions
GROUP BY lower(strip_accents(rtrim(req_code))) HAVING count(*) > 1
