-- Descriptions of each offense code that has carried several.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(updated_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                      AND CAST(substr(updated_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
                 THEN try_strptime(updated_text, '%m/%d/%Y %I:%M:%S %p') END AS valid_from
  FROM crimes
), versions AS (
  SELECT DISTINCT ON (crime_id, updated_text) crime_id, updated_text, valid_from, offense_code, primary_type, secondary_type
  FROM parsed WHERE valid_from IS NOT NULL
  ORDER BY crime_id, updated_text, ingested_at DESC
), stepped AS (
  SELECT *, lag(offense_code) OVER w AS c, lag(primary_type) OVER w AS p, lag(secondary_type) OVER w AS s
  FROM versions WINDOW w AS (PARTITION BY crime_id ORDER BY valid_from, updated_text)
), described AS (
  SELECT offense_code, primary_type, secondary_type, min(valid_from) AS first_valid_from, max(valid_from) AS last_valid_from,
         count(*) AS versions,
         count(DISTINCT crime_id) FILTER (c = offense_code AND (p <> primary_type OR s <> secondary_type)) AS records_changed
  FROM stepped GROUP BY ALL
)
SELECT * FROM described WHERE offense_code IN (SELECT offense_code FROM described GROUP BY 1 HAVING count(*) > 1)
