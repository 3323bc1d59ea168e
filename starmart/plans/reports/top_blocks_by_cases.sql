-- The ten (block, street) groups with most cases.
WITH counts AS (
  SELECT l.block, l.street, count(DISTINCT f.case_number) AS cases
  FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key
  WHERE f.case_number IS NOT NULL
  GROUP BY l.block, l.street
)
SELECT CAST(row_number() OVER (ORDER BY cases DESC, block NULLS FIRST, street NULLS FIRST) AS INTEGER) AS rank,
       block, street, cases
FROM counts
ORDER BY cases DESC, block NULLS FIRST, street NULLS FIRST
LIMIT 10
