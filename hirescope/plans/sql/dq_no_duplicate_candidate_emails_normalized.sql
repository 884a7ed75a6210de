-- Emails shared after normalisation of the local part and domain.
SELECT normalized_email, count(*) AS candidates FROM (
  SELECT lower(trim(replace(split_part(email, '@', 1), '.', ''))) || '@' || lower(CASE WHEN position('@' IN email) > 0 THEN reverse(split_part(reverse(email), '@', 1)) ELSE email END) AS normalized_email
  FROM candidates) GROUP BY normalized_email HAVING count(*) > 1
