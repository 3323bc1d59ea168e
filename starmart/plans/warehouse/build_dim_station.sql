SELECT * FROM dim_station
