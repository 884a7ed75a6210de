-- Every first/second offer pair by second-offer status.
WITH p AS (
  SELECT v2.status AS s, CAST(round(v2.base_salary * 100) AS HUGEINT) - CAST(round(v1.base_salary * 100) AS HUGEINT) AS d,
         (v2.base_salary - v1.base_salary) * 100 / nullif(v1.base_salary, 0) AS r
  FROM offers v1 JOIN offers v2 ON v1.application_id = v2.application_id WHERE v1.offer_version = 1 AND v2.offer_version = 2
)
SELECT s AS v2_status, count(*) AS count, (sign(sum(d)) * ((2 * abs(sum(d)) + 100 * count(*)) // (200 * count(*))))::DOUBLE AS avg_salary_increase,
       round(avg(r), 1) AS avg_pct_increase
FROM p GROUP BY s
