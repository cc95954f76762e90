WITH banded AS (
  SELECT country, year, TRY_CAST(floor(round(temperature, 6) / 5) * 5 AS BIGINT) AS band_start,
    count(*) OVER (PARTITION BY band_start) AS country_years
  FROM $listed_country_temperatures
)
SELECT band_start, disaster_type, count(*) AS disaster_count, country_years,
  count(*) / country_years AS rate
FROM banded JOIN $named_disasters USING (country, year)
WHERE has_type
GROUP BY band_start, disaster_type, country_years
