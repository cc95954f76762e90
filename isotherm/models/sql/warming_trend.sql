WITH centred AS (
  SELECT country, state, city,
    year(reading_date) - avg(year(reading_date)) OVER level AS x,
    temperature - avg(temperature) OVER level AS y
  FROM $readings
  WINDOW level AS (PARTITION BY country, state, city, month(reading_date))
)
SELECT country, count(DISTINCT (state, city)) AS city_count, count(*) AS reading_count,
  10 * sum(x * y) / nullif(sum(x * x), 0) AS trend_per_decade
FROM centred
GROUP BY country
