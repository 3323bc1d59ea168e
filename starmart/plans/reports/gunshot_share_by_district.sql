-- Gunshot share of victims per district of the victim's case.
WITH vd AS (
  SELECT DISTINCT v.victim_id, v.gunshot, c.district
  FROM victims v JOIN crimes c ON v.case_number = c.case_number
  WHERE c.district IS NOT NULL
)
SELECT district, count(DISTINCT victim_id) AS victims,
       count(DISTINCT CASE WHEN gunshot = 'YES' THEN victim_id END) AS gunshot_victims,
       count(DISTINCT CASE WHEN gunshot = 'YES' THEN victim_id END) / count(DISTINCT victim_id) AS share
FROM vd GROUP BY district
