-- Emails shared under the source comparison (case, accents, trailing spaces ignored; leading spaces kept).
SELECT min(email) AS email, count(*) AS candidates FROM candidates
GROUP BY lower(strip_accents(rtrim(email))) HAVING count(*) > 1
