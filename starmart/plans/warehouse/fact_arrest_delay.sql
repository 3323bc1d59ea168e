SELECT * FROM fact_arrest_delay
