-- Domestic share of current records per location type.
SELECT location_type, count(*) AS records, count(*) FILTER (WHERE domestic) AS domestic_records,
       count(*) FILTER (WHERE domestic) / count(*) AS share
FROM current_crimes GROUP BY location_type
