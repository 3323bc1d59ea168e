SELECT * FROM dim_victim
