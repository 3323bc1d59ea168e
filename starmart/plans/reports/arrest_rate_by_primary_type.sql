-- Cases and cases with a resolved arrest per primary type.
SELECT o.primary_type, count(DISTINCT f.case_number) AS cases,
       count(DISTINCT CASE WHEN f.arrest_count > 0 THEN f.case_number END) AS arrested_cases,
       count(DISTINCT CASE WHEN f.arrest_count > 0 THEN f.case_number END) / count(DISTINCT f.case_number) AS arrest_rate
FROM fact_victim_count f JOIN dim_offense o ON f.offense_key = o.offense_key
WHERE f.case_number IS NOT NULL
GROUP BY o.primary_type
