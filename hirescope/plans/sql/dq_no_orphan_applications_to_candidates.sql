-- Applications whose candidate does not exist.
SELECT id, candidate_id FROM applications a WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.id = a.candidate_id)
