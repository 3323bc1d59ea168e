-- Nearest station (ties: smaller district_text) of each located current record.
SELECT crime_id, district_text, name, distance_ft FROM (
  SELECT c.crime_id, s.district_text, s.name, sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)) AS distance_ft,
         row_number() OVER (PARTITION BY c.crime_id ORDER BY sqrt((c.x - s.x) * (c.x - s.x) + (c.y - s.y) * (c.y - s.y)), s.district_text) AS rn
  FROM current_crimes c, stations s
  WHERE c.x IS NOT NULL AND c.y IS NOT NULL
) WHERE rn = 1
