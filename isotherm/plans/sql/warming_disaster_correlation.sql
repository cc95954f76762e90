WITH means AS MATERIALIZED $listed_country_temperatures,
years AS (
  SELECT later.country, later.temperature, later.temperature - earlier.temperature AS rise,
    coalesce(disasters, 0) AS disasters
  FROM means AS later
  LEFT JOIN (SELECT country, year, count(*) AS disasters FROM $named_disasters GROUP BY ALL)
    USING (country, year)
  JOIN means AS earlier ON earlier.country = later.country AND earlier.year = later.year - 1
)
SELECT country, count(*) AS year_count,
  CASE
    WHEN count(*) >= 3 AND var_pop(disasters) > 0 AND var_pop(temperature) > 1e-20
    THEN corr(temperature, disasters)
  END AS corr_level,
  CASE
    WHEN count(*) >= 3 AND var_pop(disasters) > 0 AND var_pop(rise) > 1e-20
    THEN corr(rise, disasters)
  END AS corr_rise
FROM years
GROUP BY country
