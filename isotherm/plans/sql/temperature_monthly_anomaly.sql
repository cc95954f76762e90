WITH months AS (
  SELECT country, state, city, year(reading_date)::INTEGER AS year,
    month(reading_date)::INTEGER AS month, count(*) AS reading_count,
    avg(temperature) AS month_mean
  FROM $readings
  GROUP BY ALL
)
SELECT *, avg(month_mean) OVER (PARTITION BY country, state, city, month) AS normal,
  month_mean - normal AS anomaly
FROM months
