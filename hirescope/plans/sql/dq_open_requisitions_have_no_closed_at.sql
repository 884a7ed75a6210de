-- Open, on-hold or draft requisitions with a closing time.
SELECT id, status, closed_at FROM job_requisitions WHERE status IN ('open', 'on_hold', 'draft') AND closed_at IS NOT NULL
