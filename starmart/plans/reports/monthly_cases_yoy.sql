-- Cases per month with the same month a year before.
WITH months AS (
  SELECT d.year, d.month, count(DISTINCT f.case_number) AS cases
  FROM fact_victim_count f JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.case_number IS NOT NULL
  GROUP BY d.year, d.month
)
SELECT m.year, m.month, m.cases,
       CASE WHEN m.year - 1 < 1991 THEN NULL ELSE coalesce(p.cases, 0) END AS prev_year_cases,
       m.cases - CASE WHEN m.year - 1 < 1991 THEN NULL ELSE coalesce(p.cases, 0) END AS change
FROM months m LEFT JOIN months p ON p.year = m.year - 1 AND p.month = m.month
