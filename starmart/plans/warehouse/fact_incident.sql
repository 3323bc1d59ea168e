SELECT * FROM fact_incident
