-- Every pair of current records, compared one by one.
WITH located AS (
  SELECT crime_id, case_number, primary_type, x, y, CAST(occurred_at AS DATE) AS day
  FROM current_crimes JOIN (SELECT DISTINCT occurred_text, occurred_at FROM parsed_crimes) USING (occurred_text)
  WHERE x IS NOT NULL AND y IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT a.primary_type, CAST(ceil(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) / 100) AS INTEGER) AS distance_band,
       CAST(abs(date_diff('day', a.day, b.day)) AS INTEGER) AS days_apart, count(*) AS pairs
FROM located a JOIN located b ON a.primary_type = b.primary_type AND a.crime_id < b.crime_id
WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000 AND abs(date_diff('day', a.day, b.day)) <= 14
  AND (a.case_number <> b.case_number) IS NOT FALSE
GROUP BY ALL
