-- One row per parsable (crime_id, updated_text) version with its validity interval.
WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(updated_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                      AND CAST(substr(updated_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
                 THEN try_strptime(updated_text, '%m/%d/%Y %I:%M:%S %p') END AS valid_from
  FROM crimes
), versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_id, updated_text ORDER BY ingested_at DESC) AS _rn
    FROM parsed WHERE valid_from IS NOT NULL
  ) WHERE _rn = 1
)
SELECT crime_id, valid_from,
       lead(valid_from) OVER (PARTITION BY crime_id ORDER BY valid_from, updated_text) AS valid_to,
       lead(valid_from) OVER (PARTITION BY crime_id ORDER BY valid_from, updated_text) IS NULL AS is_current,
       arrested, offense_code, location_type, block_address
FROM versions
