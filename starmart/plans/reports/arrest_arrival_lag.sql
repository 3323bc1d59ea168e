SELECT charge_type, count(*) AS arrests, count(*) FILTER (arrived_at IS NULL) AS pending, count(lag) AS lags,
       avg(lag) AS mean_days, median(lag) AS median_days, max(lag) AS max_days
FROM (
  SELECT charge_type, arrived_at, date_diff('microsecond', arrested_at, arrived_at) / 86400000000.0 AS lag
  FROM parsed_arrests LEFT JOIN (SELECT arrest_id, min(arrived_at) AS arrived_at FROM arrest_arrivals GROUP BY 1) USING (arrest_id)
) GROUP BY charge_type
