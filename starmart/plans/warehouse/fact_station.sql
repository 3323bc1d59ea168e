SELECT * FROM fact_station
