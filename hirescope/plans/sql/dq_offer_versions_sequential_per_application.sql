-- Applications whose versions are not 1..n.
SELECT DISTINCT application_id FROM (
  SELECT application_id, offer_version, row_number() OVER (PARTITION BY application_id ORDER BY offer_version) AS rn FROM offers
) WHERE offer_version <> rn
