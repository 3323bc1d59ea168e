SELECT * FROM fact_arrest_count
