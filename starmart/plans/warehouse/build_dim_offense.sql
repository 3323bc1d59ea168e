SELECT * FROM dim_offense
