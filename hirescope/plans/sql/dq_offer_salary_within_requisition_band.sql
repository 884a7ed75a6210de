-- First offers far outside the requisition's band.
SELECT o.id AS offer_id, o.base_salary, r.salary_range_min, r.salary_range_max
FROM offers o JOIN applications a ON o.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
WHERE o.offer_version = 1 AND r.salary_range_min IS NOT NULL AND r.salary_range_max IS NOT NULL
  AND (o.base_salary < r.salary_range_min * 0.9 OR o.base_salary > r.salary_range_max * 1.1)
