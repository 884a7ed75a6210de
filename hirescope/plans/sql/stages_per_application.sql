-- Stage rows per application by application status.
SELECT a.status, count(DISTINCT a.id) AS applications, count(ps.id) AS total_stages,
       ((200 * count(ps.id) + count(DISTINCT a.id)) // (2 * count(DISTINCT a.id))) / 100.0 AS avg_stages_per_app
FROM applications a LEFT JOIN pipeline_stages ps ON ps.application_id = a.id GROUP BY a.status
