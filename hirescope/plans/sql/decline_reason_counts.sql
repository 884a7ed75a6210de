-- Offers per non-missing decline reason.
SELECT decline_reason, count(*) AS count FROM offers WHERE decline_reason IS NOT NULL GROUP BY 1
