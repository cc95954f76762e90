SELECT field[1] AS region, field[2] AS country, field[7] AS year,
  avg(temperature) AS avgtemperature, count(*) AS line_count
FROM $line_outcomes
WHERE outcome = 'kept'
GROUP BY ALL
