SELECT country, state, city, reading_date, line_id, temperature,
  count(*) OVER same_day AS version_count,
  count(DISTINCT temperature) OVER same_day > 1 AS has_conflict
FROM $readings
WINDOW same_day AS (PARTITION BY country, state, city, reading_date)
QUALIFY line_id = max(line_id) OVER same_day
