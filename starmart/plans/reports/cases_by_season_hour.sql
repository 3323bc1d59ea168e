-- Distinct cases per season and hour, date and time resolved.
SELECT d.season, t.hour, count(DISTINCT f.case_number) AS cases
FROM fact_victim_count f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_time t ON f.time_key = t.time_key
GROUP BY d.season, t.hour
