-- Arrests earlier than the first parsed occurrence of their case.
WITH first AS (
  SELECT case_number, min(occurred_at) AS first_occurred FROM parsed_crimes
  WHERE case_number IS NOT NULL GROUP BY case_number HAVING min(occurred_at) IS NOT NULL
)
SELECT a.arrest_id, a.case_number, date_diff('second', f.first_occurred, a.arrested_at) / 60.0 AS minutes_to_arrest
FROM parsed_arrests a JOIN first f ON a.case_number = f.case_number
WHERE a.arrested_at < f.first_occurred
