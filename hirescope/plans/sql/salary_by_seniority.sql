-- First-offer salary statistics per seniority, any status.
SELECT r.seniority_level, count(*) AS num_offers,
       ((2 * CAST(sum(o.base_salary) * 100 AS HUGEINT) + 100 * count(*)) // (200 * count(*)))::DOUBLE AS avg_salary,
       min(o.base_salary) AS min_salary, max(o.base_salary) AS max_salary
FROM offers o JOIN applications a ON o.application_id = a.id JOIN job_requisitions r ON a.requisition_id = r.id
WHERE o.offer_version = 1 GROUP BY r.seniority_level
