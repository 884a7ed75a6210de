-- Applications dated after the checking moment 2025-11-01.
SELECT id, applied_at FROM applications WHERE applied_at > TIMESTAMP '2025-11-01 00:00:00'
