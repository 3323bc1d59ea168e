-- Distinct victims per age range, sex and gunshot flag.
SELECT age_range, sex, gunshot, count(DISTINCT victim_id) AS victims FROM victims GROUP BY ALL
