-- Normal forms with two or more raw spellings.
WITH v AS (
  SELECT 'location_type' AS column_name, location_type AS raw FROM crimes
  UNION ALL SELECT 'primary_type', primary_type FROM crimes
  UNION ALL SELECT 'secondary_type', secondary_type FROM crimes
)
SELECT column_name, upper(trim(regexp_replace(raw, '\s+', ' ', 'g'))) AS normalized,
       count(DISTINCT raw) AS spellings, count(*) AS rows
FROM v WHERE raw IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT raw) >= 2
