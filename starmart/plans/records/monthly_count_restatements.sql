-- Counts per month as known at its end, and as known now.
WITH parsed AS (
  SELECT crime_id, arrested, ingested_at, updated_text, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
         CASE WHEN regexp_full_match(updated_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AaPp][Mm]')
                   AND CAST(substr(updated_text, 12, 2) AS INTEGER) BETWEEN 1 AND 12
              THEN try_strptime(updated_text, '%m/%d/%Y %I:%M:%S %p') END AS updated
  FROM parsed_crimes
), ends AS (
  SELECT DISTINCT month, month + INTERVAL 1 MONTH AS until FROM parsed WHERE month IS NOT NULL
), known AS (
  SELECT DISTINCT ON (e.month, crime_id) e.month AS asked, p.month, arrested
  FROM ends e JOIN parsed p ON CAST(p.ingested_at AS TIMESTAMP) < e.until
  ORDER BY e.month, crime_id, updated IS NOT NULL DESC, updated DESC, ingested_at DESC, updated_text DESC
), firsts AS (
  SELECT asked AS month_start, count(*) AS n, count(*) FILTER (arrested) AS a FROM known WHERE month = asked GROUP BY 1
), latest AS (
  SELECT DISTINCT ON (crime_id) month, arrested FROM parsed
  ORDER BY crime_id, updated IS NOT NULL DESC, updated DESC, ingested_at DESC, updated_text DESC
), finals AS (
  SELECT month AS month_start, count(*) AS n, count(*) FILTER (arrested) AS a FROM latest WHERE month IS NOT NULL GROUP BY 1
)
SELECT month_start, coalesce(f.n, 0) AS first_records, coalesce(l.n, 0) AS final_records,
       coalesce(f.a, 0) AS first_arrested, coalesce(l.a, 0) AS final_arrested
FROM firsts f FULL JOIN finals l USING (month_start)
