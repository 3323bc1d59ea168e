SELECT * FROM dim_arrest
