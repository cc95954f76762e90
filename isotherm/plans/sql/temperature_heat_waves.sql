WITH days AS MATERIALIZED $city_days,
thresholds AS (
  SELECT country, state, city, list(peak ORDER BY peak)[(9 * count(*) + 9) // 10] AS threshold
  FROM days
  GROUP BY country, state, city
),
hot AS (
  SELECT *,
    reading_date - row_number() OVER (
      PARTITION BY country, state, city ORDER BY reading_date
    )::INTEGER AS run
  FROM days JOIN thresholds USING (country, state, city)
  WHERE peak > threshold
)
SELECT country, state, city, min(reading_date) AS start_date, max(reading_date) AS end_date,
  count(*)::INTEGER AS day_count, threshold, max(peak) AS peak_temperature
FROM hot
GROUP BY country, state, city, threshold, run
HAVING count(*) >= 3
