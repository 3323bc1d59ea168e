-- Victims of unknown cases with their copies.
SELECT victim_id, max(case_number) AS case_number, count(*) AS copies
FROM victims v
WHERE case_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crimes c WHERE c.case_number = v.case_number)
GROUP BY victim_id
