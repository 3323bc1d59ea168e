SELECT * FROM fact_victim
