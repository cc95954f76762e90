SELECT country, state, city, reading_date, day_mean,
  (count(*) OVER recent)::INTEGER AS day_count, avg(day_mean) OVER recent AS mean_30d
FROM $city_days
WINDOW recent AS (
  PARTITION BY country, state, city ORDER BY reading_date RANGE INTERVAL 29 DAYS PRECEDING
)
