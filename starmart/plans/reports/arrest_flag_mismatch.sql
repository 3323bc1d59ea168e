-- Cases whose current arrest flag disagrees with the arrest records.
WITH f AS (
  SELECT case_number, bool_or(arrested) AS flagged FROM current_crimes WHERE case_number IS NOT NULL GROUP BY case_number
), a AS (SELECT case_number, count(*) AS n FROM arrests GROUP BY case_number),
j AS (SELECT f.case_number, f.flagged, coalesce(a.n, 0) AS arrests FROM f LEFT JOIN a USING (case_number))
SELECT case_number,
       CASE WHEN flagged AND arrests = 0 THEN 'flag_without_arrest' ELSE 'arrest_without_flag' END AS kind, arrests
FROM j WHERE (flagged AND arrests = 0) OR (NOT flagged AND arrests > 0)
