SELECT country, state, city, reading_date, avg(temperature) AS day_mean, max(temperature) AS peak
FROM $readings
GROUP BY ALL
