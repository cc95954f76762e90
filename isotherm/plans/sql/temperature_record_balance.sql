WITH months AS MATERIALIZED (
  SELECT country, state, city, year, month, round(month_mean, 9) AS mean
  FROM $temperature_monthly_anomaly
),
compared AS (
  SELECT country, now.year, count(*) + 1 AS nth, bool_and(now.mean > past.mean) AS is_warmest,
    bool_and(now.mean < past.mean) AS is_coldest
  FROM months AS now JOIN months AS past USING (country, state, city, month)
  WHERE past.year < now.year
  GROUP BY country, state, city, month, now.year
)
SELECT country, year, count(*) AS month_count, count(*) FILTER (is_warmest) AS warm_records,
  count(*) FILTER (is_coldest) AS cold_records, sum(1 / nth) AS expected_records
FROM compared
GROUP BY ALL
