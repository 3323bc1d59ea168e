-- Histogram of fact rows per case.
SELECT rows_per_case, count(*) AS cases
FROM (SELECT case_number, count(*) AS rows_per_case FROM fact_victim_count WHERE case_number IS NOT NULL GROUP BY case_number)
GROUP BY rows_per_case
