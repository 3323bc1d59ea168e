SELECT * FROM fact_arrest
