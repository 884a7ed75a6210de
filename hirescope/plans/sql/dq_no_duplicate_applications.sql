-- Repeated (candidate, requisition) pairs.
SELECT candidate_id, requisition_id, count(*) AS applications FROM applications GROUP BY 1, 2 HAVING count(*) > 1
