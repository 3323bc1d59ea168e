-- Current version per crime_id: latest parsed update, then arrival, then text.
SELECT * FROM current_crimes
