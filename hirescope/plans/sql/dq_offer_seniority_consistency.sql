-- Offers below the salary floor of their requisition's seniority.
SELECT o.id AS offer_id, r.seniority_level, o.base_salary
FROM offers o JOIN applications a ON o.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
WHERE o.base_salary < CASE r.seniority_level WHEN 'intern' THEN 20000 WHEN 'entry' THEN 40000 WHEN 'mid' THEN 60000
  WHEN 'senior' THEN 100000 WHEN 'staff' THEN 130000 WHEN 'manager' THEN 110000 WHEN 'director' THEN 150000
  WHEN 'vp' THEN 180000 WHEN 'executive' THEN 200000 END
