-- Locations reached by at least 25 distinct cases.
SELECT l.location_key, l.block, l.street, l.location_type, count(DISTINCT f.case_number) AS cases
FROM fact_victim_count f JOIN dim_location l ON f.location_key = l.location_key
GROUP BY ALL
HAVING count(DISTINCT f.case_number) >= 25
