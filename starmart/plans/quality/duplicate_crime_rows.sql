-- Groups of identical crime rows (every column equal, NULLs equal).
SELECT crime_id, updated_text, ingested_at, count(*) AS copies
FROM crimes
GROUP BY crime_id, case_number, occurred_text, block_address, offense_code, primary_type, secondary_type,
         location_type, arrested, domestic, beat, district, ward, community_area, x, y, latitude, longitude,
         location_text, year, fbi_code, updated_text, ingested_at
HAVING count(*) >= 2
