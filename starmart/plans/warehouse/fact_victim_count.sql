SELECT * FROM fact_victim_count
