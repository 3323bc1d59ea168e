SELECT * FROM fact_location
