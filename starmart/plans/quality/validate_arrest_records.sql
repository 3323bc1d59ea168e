-- (arrest_id, reason) for every broken arrest rule.
SELECT DISTINCT * FROM (
  SELECT arrest_id, 'missing_case_number' AS reason FROM arrests WHERE case_number IS NULL
  UNION ALL SELECT arrest_id, 'unknown_case' FROM arrests a
            WHERE case_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crimes c WHERE c.case_number = a.case_number)
  UNION ALL SELECT arrest_id, 'bad_arrest_time' FROM parsed_arrests WHERE arrested_at IS NULL
)
