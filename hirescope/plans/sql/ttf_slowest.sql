-- The ten slowest fills, ties by application id.
SELECT r.req_code, r.title, r.department, r.seniority_level, r.location, CAST(r.opened_at AS DATE) AS opened_at,
       CAST(a.applied_at AS DATE) AS hired_at, CASE WHEN epoch_us(a.applied_at) - epoch_us(r.opened_at) >= 0 THEN (epoch_us(a.applied_at) - epoch_us(r.opened_at)) // 86400000000 ELSE -((epoch_us(r.opened_at) - epoch_us(a.applied_at)) // 86400000000) END AS days_to_fill
FROM job_requisitions r JOIN applications a ON a.requisition_id = r.id
WHERE r.status = 'filled' AND r.opened_at IS NOT NULL AND a.status = 'hired'
ORDER BY days_to_fill DESC, a.id LIMIT 10
