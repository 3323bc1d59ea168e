-- Fact rows with readable dimension attributes.
SELECT f.incident_key, f.case_number, d.label AS date_label, d.season, t.label AS time_label,
       l.district, l.block, l.street, l.location_type, o.primary_type, o.secondary_type,
       a.arrested, a.charge, v.age_range, v.sex, s.name AS station_name,
       CASE WHEN f.minutes_to_arrest <> -1 THEN f.minutes_to_arrest END AS minutes_to_arrest
FROM fact_incident f
LEFT JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_time t ON f.time_key = t.time_key
LEFT JOIN dim_location l ON f.location_key = l.location_key
LEFT JOIN dim_offense o ON f.offense_key = o.offense_key
LEFT JOIN dim_arrest a ON f.arrest_key = a.arrest_key
LEFT JOIN dim_victim v ON f.victim_key = v.victim_key
LEFT JOIN dim_station s ON f.station_key = s.station_key
