WITH days AS MATERIALIZED $city_days
SELECT earlier.country, earlier.state, earlier.city, earlier.reading_date + 1 AS gap_start,
  later.reading_date - 1 AS gap_end, (gap_end - gap_start + 1)::INTEGER AS missing_days
FROM days AS earlier
ASOF JOIN days AS later
  ON earlier.country = later.country AND earlier.state = later.state AND earlier.city = later.city
  AND earlier.reading_date < later.reading_date
WHERE missing_days > 0
