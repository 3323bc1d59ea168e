-- Monthly cases per district and the running total.
WITH months AS (
  SELECT l.district, d.year, d.month, count(DISTINCT f.case_number) AS cases
  FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.case_number IS NOT NULL
  GROUP BY l.district, d.year, d.month
)
SELECT district, year, month, cases,
       sum(cases) OVER (PARTITION BY district ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cases
FROM months
