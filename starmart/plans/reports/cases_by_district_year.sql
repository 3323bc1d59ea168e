-- Distinct cases per location district and year.
SELECT l.district, d.year, count(DISTINCT f.case_number) AS cases
FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key JOIN dim_date d ON f.date_key = d.date_key
WHERE f.case_number IS NOT NULL
GROUP BY l.district, d.year
