-- Reference SQL (DuckDB) for the star schema: the seven dimensions, the nine
-- fact stages and the finished incident fact, written directly from their
-- definitions as chained left joins over the views crimes, arrests, victims
-- and stations.  Each name below is a CTE; a query's own SQL is appended
-- after this list.
parsed_crimes AS (
  SELECT *,
         CASE WHEN regexp_full_match(occurred_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                   AND CAST(substr(occurred_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN try_strptime(occurred_text, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at
  FROM crimes
),
parsed_arrests AS (
  SELECT *,
         CASE WHEN regexp_full_match(arrested_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                   AND CAST(substr(arrested_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN try_strptime(arrested_text, '%m/%d/%Y %I:%M:%S %p') END AS arrested_at
  FROM arrests
),
current_crimes AS (
  SELECT * EXCLUDE (_updated, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crime_id
                                 ORDER BY _updated IS NOT NULL DESC, _updated DESC, ingested_at DESC, updated_text DESC) AS _rn
    FROM (SELECT *, CASE WHEN regexp_full_match(updated_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                              AND CAST(substr(updated_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
                         THEN try_strptime(updated_text, '%m/%d/%Y %I:%M:%S %p') END AS _updated
          FROM crimes)
  ) WHERE _rn = 1
),
calendar_days AS (
  SELECT CAST(generate_series AS DATE) AS d
  FROM generate_series(TIMESTAMP '1991-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)
),
dim_date AS (
  SELECT CAST(date_diff('day', DATE '1991-01-01', d) AS BIGINT) AS date_key,
         strftime(d, '%d/%m/%Y') AS label,
         CAST(year(d) AS INTEGER) AS year,
         CAST(month(d) AS INTEGER) AS month,
         CASE WHEN month(d) * 100 + day(d) BETWEEN 320 AND 620 THEN 'primavera'
              WHEN month(d) * 100 + day(d) BETWEEN 621 AND 921 THEN 'verano'
              WHEN month(d) * 100 + day(d) BETWEEN 922 AND 1220 THEN 'otoño'
              ELSE 'invierno' END AS season,
         CAST(day(d) AS INTEGER) AS day
  FROM calendar_days
),
dim_time AS (
  SELECT CAST(m AS BIGINT) AS time_key,
         lpad(CAST(m // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(m % 60 AS VARCHAR), 2, '0') AS label,
         CAST(m // 60 AS INTEGER) AS hour,
         CAST(m % 60 AS INTEGER) AS minute
  FROM range(1440) t(m)
),
dim_station AS (
  SELECT district, zip, x, y, latitude, longitude, name,
         CAST(row_number() OVER (ORDER BY district NULLS FIRST, zip NULLS FIRST, x NULLS FIRST, y NULLS FIRST,
                                 latitude NULLS FIRST, longitude NULLS FIRST, name NULLS FIRST) - 1 AS BIGINT) AS station_key
  FROM (SELECT CASE WHEN district_text = 'Headquarters' THEN 0 ELSE TRY_CAST(district_text AS INTEGER) END AS district,
               zip, x, y, latitude, longitude, name
        FROM stations)
),
location_rows AS (
  SELECT case_number, location_type, beat, district, ward, x, y, latitude, longitude,
         substr(block_address, 1, 5) AS block, substr(block_address, 6, 200) AS street
  FROM crimes
),
dim_location AS (
  SELECT location_type, beat, district, ward, x, y, latitude, longitude, block, street,
         CAST(row_number() OVER (ORDER BY district NULLS FIRST, location_type NULLS FIRST, beat NULLS FIRST,
                                 ward NULLS FIRST, x NULLS FIRST, y NULLS FIRST, latitude NULLS FIRST,
                                 longitude NULLS FIRST, block NULLS FIRST, street NULLS FIRST) - 1 AS BIGINT) AS location_key
  FROM (SELECT DISTINCT location_type, beat, district, ward, x, y, latitude, longitude, block, street FROM location_rows)
),
dim_offense AS (
  SELECT offense_code, primary_type, secondary_type,
         CAST(row_number() OVER (ORDER BY offense_code NULLS FIRST, primary_type NULLS FIRST,
                                 secondary_type NULLS FIRST) - 1 AS BIGINT) AS offense_key
  FROM (SELECT DISTINCT offense_code, primary_type, secondary_type FROM crimes)
),
arrest_pairs AS (
  SELECT c.case_number, c.arrested, a.race, a.charge, a.charge_type, a.charge_class
  FROM crimes c LEFT JOIN arrests a ON c.case_number = a.case_number
),
dim_arrest AS (
  SELECT arrested, race, charge, charge_type, charge_class,
         CAST(row_number() OVER (ORDER BY first_case NULLS FIRST, arrested NULLS FIRST, race NULLS FIRST,
                                 charge NULLS FIRST, charge_type NULLS FIRST, charge_class NULLS FIRST) - 1 AS BIGINT) AS arrest_key
  FROM (SELECT arrested, race, charge, charge_type, charge_class, min(case_number) AS first_case
        FROM arrest_pairs GROUP BY arrested, race, charge, charge_type, charge_class)
),
dim_victim AS (
  SELECT age_range, sex, race, gunshot, TRUE AS is_victim,
         CAST(row_number() OVER (ORDER BY age_range NULLS FIRST, sex NULLS FIRST, race NULLS FIRST,
                                 gunshot NULLS FIRST) - 1 AS BIGINT) AS victim_key
  FROM (SELECT DISTINCT age_range, sex, race, gunshot FROM victims)
),
fact_date_time AS (
  SELECT DISTINCT case_number,
         CAST(hour(occurred_at) * 60 + minute(occurred_at) AS BIGINT) AS time_key,
         CASE WHEN CAST(occurred_at AS DATE) BETWEEN DATE '1991-01-01' AND DATE '2024-12-31'
              THEN CAST(date_diff('day', DATE '1991-01-01', CAST(occurred_at AS DATE)) AS BIGINT) END AS date_key
  FROM parsed_crimes
),
location_keys AS (
  SELECT DISTINCT r.case_number, d.location_key
  FROM location_rows r LEFT JOIN dim_location d
    ON r.location_type = d.location_type AND r.beat = d.beat AND r.district = d.district AND r.ward = d.ward
   AND r.x = d.x AND r.y = d.y AND r.latitude = d.latitude AND r.longitude = d.longitude
   AND r.block = d.block AND r.street = d.street
),
fact_location AS (
  SELECT DISTINCT s.case_number, s.time_key, s.date_key, k.location_key
  FROM fact_date_time s LEFT JOIN location_keys k ON s.case_number = k.case_number
),
arrest_keys AS (
  SELECT DISTINCT p.case_number, d.arrest_key
  FROM arrest_pairs p LEFT JOIN dim_arrest d
    ON p.arrested = d.arrested AND p.race = d.race AND p.charge = d.charge
   AND p.charge_type = d.charge_type AND p.charge_class = d.charge_class
),
fact_arrest AS (
  SELECT DISTINCT s.*, k.arrest_key
  FROM fact_location s LEFT JOIN arrest_keys k ON s.case_number = k.case_number
),
station_keys AS (
  SELECT DISTINCT c.case_number, d.station_key
  FROM crimes c LEFT JOIN dim_station d ON c.district = d.district
),
fact_station AS (
  SELECT DISTINCT s.*, k.station_key
  FROM fact_arrest s LEFT JOIN station_keys k ON s.case_number = k.case_number
),
offense_keys AS (
  SELECT DISTINCT c.case_number, d.offense_key
  FROM crimes c LEFT JOIN dim_offense d
    ON c.offense_code = d.offense_code AND c.primary_type = d.primary_type AND c.secondary_type = d.secondary_type
),
fact_offense AS (
  SELECT DISTINCT s.*, k.offense_key
  FROM fact_station s LEFT JOIN offense_keys k ON s.case_number = k.case_number
),
victim_keys AS (
  SELECT DISTINCT v.case_number, d.victim_key
  FROM victims v LEFT JOIN dim_victim d
    ON v.age_range = d.age_range AND v.sex = d.sex AND v.race = d.race AND v.gunshot = d.gunshot
),
fact_victim AS (
  SELECT DISTINCT s.*, k.victim_key
  FROM fact_offense s LEFT JOIN victim_keys k ON s.case_number = k.case_number
),
fact_arrest_delay AS (
  SELECT DISTINCT s.case_number,
         coalesce(s.time_key, -1) AS time_key, coalesce(s.date_key, -1) AS date_key,
         coalesce(s.location_key, -1) AS location_key, coalesce(s.arrest_key, -1) AS arrest_key,
         coalesce(s.station_key, -1) AS station_key, coalesce(s.offense_key, -1) AS offense_key,
         coalesce(s.victim_key, -1) AS victim_key,
         coalesce(CAST(date_diff('second',
                                 CAST(DATE '1991-01-01' + CAST(s.date_key AS INTEGER) AS TIMESTAMP)
                                   + to_minutes(CAST(s.time_key AS BIGINT)),
                                 a.arrested_at) AS DOUBLE) / 60.0, -1.0) AS minutes_to_arrest
  FROM fact_victim s LEFT JOIN parsed_arrests a ON s.case_number = a.case_number
),
arrest_counts AS (
  SELECT case_number, count(DISTINCT arrest_key) AS n FROM fact_arrest_delay WHERE case_number IS NOT NULL GROUP BY case_number
),
fact_arrest_count AS (
  SELECT s.*, CAST(CASE WHEN s.arrest_key = -1 THEN 0 ELSE coalesce(c.n, 1) END AS BIGINT) AS arrest_count
  FROM fact_arrest_delay s LEFT JOIN arrest_counts c ON s.case_number = c.case_number
),
victim_counts AS (
  SELECT case_number, count(DISTINCT victim_key) AS n FROM fact_arrest_count WHERE case_number IS NOT NULL GROUP BY case_number
),
fact_victim_count AS (
  SELECT s.*, CAST(CASE WHEN s.victim_key = -1 THEN 0 ELSE coalesce(c.n, 1) END AS BIGINT) AS victim_count
  FROM fact_arrest_count s LEFT JOIN victim_counts c ON s.case_number = c.case_number
),
fact_incident AS (
  SELECT *,
         CAST(row_number() OVER (ORDER BY case_number NULLS FIRST, time_key NULLS FIRST, date_key NULLS FIRST,
                                 location_key NULLS FIRST, arrest_key NULLS FIRST, station_key NULLS FIRST,
                                 offense_key NULLS FIRST, victim_key NULLS FIRST, minutes_to_arrest NULLS FIRST,
                                 arrest_count NULLS FIRST, victim_count NULLS FIRST) - 1 AS BIGINT) AS incident_key
  FROM fact_victim_count
)
