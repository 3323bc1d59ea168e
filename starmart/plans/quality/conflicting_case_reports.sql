-- Cases with two or more records and their distinct codes, times and blocks.
SELECT case_number, count(DISTINCT crime_id) AS reports, count(DISTINCT offense_code) AS offense_codes,
       count(DISTINCT occurred_text) AS occurred_texts, count(DISTINCT block_address) AS blocks
FROM crimes WHERE case_number IS NOT NULL
GROUP BY case_number HAVING count(DISTINCT crime_id) >= 2
