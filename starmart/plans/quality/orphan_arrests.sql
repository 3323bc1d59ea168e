-- Arrests of unknown cases and whether the trimmed, upper-cased case is known.
SELECT a.arrest_id, a.case_number,
       EXISTS (SELECT 1 FROM crimes c WHERE c.case_number = upper(regexp_replace(a.case_number, '^\s+|\s+$', '', 'g'))) AS near_match
FROM arrests a
WHERE a.case_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crimes c WHERE c.case_number = a.case_number)
