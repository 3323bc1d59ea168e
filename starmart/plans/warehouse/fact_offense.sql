SELECT * FROM fact_offense
