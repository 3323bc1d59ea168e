-- Exact median delay over distinct (case, delay) pairs per location district.
WITH pairs AS (
  SELECT DISTINCT l.district, f.case_number, f.minutes_to_arrest
  FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key
  WHERE f.case_number IS NOT NULL AND f.minutes_to_arrest <> -1
)
SELECT district, count(*) AS delays, median(minutes_to_arrest) AS median_minutes
FROM pairs GROUP BY district
