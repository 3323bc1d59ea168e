-- Cases and arrested cases by every choice of year, district and offense type.
WITH f AS (
  SELECT d.year, l.district, o.primary_type, f.case_number, f.arrest_count
  FROM fact_victim_count f LEFT JOIN dim_date d USING (date_key) LEFT JOIN dim_location l USING (location_key)
       LEFT JOIN dim_offense o USING (offense_key)
  WHERE f.case_number IS NOT NULL
)
SELECT grouping(year) = 0 AS by_year, grouping(district) = 0 AS by_district, grouping(primary_type) = 0 AS by_type,
       year, district, primary_type, count(DISTINCT case_number) AS cases,
       count(DISTINCT case_number) FILTER (arrest_count > 0) AS arrested_cases
FROM f GROUP BY CUBE (year, district, primary_type)
