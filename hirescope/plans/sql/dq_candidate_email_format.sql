-- Emails without a dot somewhere after an '@'.
SELECT id, email FROM candidates WHERE NOT (email LIKE '%@%.%')
