-- Cases and median delay of the cases that reach each station.
WITH reached AS (
  SELECT station_key, case_number, minutes_to_arrest FROM fact_victim_count
  WHERE case_number IS NOT NULL AND station_key <> -1
), delays AS (
  SELECT station_key, count(*) AS delays, median(minutes_to_arrest) AS median_minutes
  FROM (SELECT DISTINCT * FROM reached WHERE minutes_to_arrest <> -1) GROUP BY 1
), cases AS (SELECT station_key, count(DISTINCT case_number) AS cases FROM reached GROUP BY 1)
SELECT station_key, district, name, coalesce(cases, 0) AS cases, coalesce(delays, 0) AS delays, median_minutes
FROM dim_station LEFT JOIN cases USING (station_key) LEFT JOIN delays USING (station_key)
