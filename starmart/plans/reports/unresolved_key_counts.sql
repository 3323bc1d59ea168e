-- Rows and cases with the -1 placeholder per column.
WITH cols(column_name) AS (VALUES ('time_key'), ('date_key'), ('location_key'), ('arrest_key'), ('station_key'),
                                  ('offense_key'), ('victim_key'), ('minutes_to_arrest')),
long_rows AS (
  UNPIVOT (SELECT case_number, CAST(time_key AS DOUBLE) AS time_key, CAST(date_key AS DOUBLE) AS date_key,
                  CAST(location_key AS DOUBLE) AS location_key, CAST(arrest_key AS DOUBLE) AS arrest_key,
                  CAST(station_key AS DOUBLE) AS station_key, CAST(offense_key AS DOUBLE) AS offense_key,
                  CAST(victim_key AS DOUBLE) AS victim_key, minutes_to_arrest FROM fact_victim_count)
  ON time_key, date_key, location_key, arrest_key, station_key, offense_key, victim_key, minutes_to_arrest
  INTO NAME column_name VALUE v
)
SELECT c.column_name,
       (SELECT count(*) FROM long_rows l WHERE l.column_name = c.column_name AND l.v = -1) AS unresolved_rows,
       (SELECT count(DISTINCT case_number) FROM long_rows l WHERE l.column_name = c.column_name AND l.v = -1) AS unresolved_cases
FROM cols c
