-- Top three primary types per district, ties sharing a rank.
WITH counts AS (
  SELECT l.district, o.primary_type, count(DISTINCT f.case_number) AS cases
  FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key JOIN dim_offense o ON f.offense_key = o.offense_key
  WHERE f.case_number IS NOT NULL
  GROUP BY l.district, o.primary_type
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY district ORDER BY cases DESC) AS INTEGER) AS rank FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
