-- Distinct cases per station, zero when none.
SELECT s.station_key, s.district, s.name,
       (SELECT count(DISTINCT f.case_number) FROM fact_victim_count f WHERE f.station_key = s.station_key) AS cases
FROM dim_station s
