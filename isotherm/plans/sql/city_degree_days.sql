SELECT country, state, city, year(reading_date)::INTEGER AS year, count(*) AS day_count,
  sum(if(day_mean < 65, 65 - day_mean, 0)) AS heating_degree_days,
  sum(if(day_mean > 65, day_mean - 65, 0)) AS cooling_degree_days
FROM $city_days
GROUP BY ALL
