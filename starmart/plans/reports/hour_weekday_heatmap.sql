-- Cases per ISO weekday and hour.
SELECT CAST(isodow(make_date(d.year, d.month, d.day)) AS INTEGER) AS weekday, t.hour, count(DISTINCT f.case_number) AS cases
FROM fact_victim_count f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_time t ON f.time_key = t.time_key
GROUP BY ALL
