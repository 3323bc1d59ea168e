SELECT * FROM fact_date_time
