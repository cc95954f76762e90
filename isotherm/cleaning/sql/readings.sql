SELECT line_id, field[1] AS region, field[2] AS country, field[3] AS state, field[4] AS city,
  TRY(make_date(field[7]::INTEGER, field[5]::INTEGER, field[6]::INTEGER)) AS reading_date,
  abs(temperature) AS temperature
FROM $line_fields AS lines
WHERE NOT starts_with(line, 'Region')
  AND regexp_full_match(array_to_string(field[5:7], ','), '[0-9]+,[0-9]+,[0-9]+')
  AND year(reading_date) BETWEEN 1900 AND 2100
  AND isfinite(lines.temperature) AND lines.temperature >= 0
