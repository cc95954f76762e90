SELECT country, year(reading_date)::INTEGER AS year, avg(temperature) AS temperature
FROM $readings
WHERE country IN (SELECT name FROM country)
GROUP BY ALL
