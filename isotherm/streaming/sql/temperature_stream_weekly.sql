SELECT country, date_trunc('week', reading_date)::DATE AS week_start, count(*) AS reading_count,
  avg(temperature) AS mean_temperature, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature
FROM $readings
GROUP BY ALL
