-- One row per case of the crime feed.
WITH r AS (
  SELECT case_number, count(DISTINCT crime_id) AS reports, min(occurred_at) AS first_occurred
  FROM parsed_crimes WHERE case_number IS NOT NULL GROUP BY case_number
), f AS (
  SELECT case_number, bool_or(arrested) AS flagged FROM current_crimes WHERE case_number IS NOT NULL GROUP BY case_number
), a AS (SELECT case_number, count(*) AS n FROM arrests GROUP BY case_number),
v AS (SELECT case_number, count(DISTINCT victim_id) AS n FROM victims GROUP BY case_number)
SELECT r.case_number, r.reports, r.first_occurred, coalesce(f.flagged, FALSE) AS flagged_arrest,
       coalesce(a.n, 0) AS arrests, coalesce(v.n, 0) AS victims
FROM r LEFT JOIN f USING (case_number) LEFT JOIN a USING (case_number) LEFT JOIN v USING (case_number)
