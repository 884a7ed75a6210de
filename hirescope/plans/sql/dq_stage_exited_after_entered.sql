-- Stage visits ending before they begin.
SELECT id, entered_at, exited_at FROM pipeline_stages WHERE exited_at < entered_at
