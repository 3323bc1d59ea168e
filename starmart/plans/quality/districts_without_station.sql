-- Crime rows and cases of districts without a station.
SELECT district, count(*) AS crime_rows, count(DISTINCT case_number) AS cases
FROM crimes c
WHERE NOT EXISTS (SELECT 1 FROM dim_station s WHERE s.district = c.district)
GROUP BY district
