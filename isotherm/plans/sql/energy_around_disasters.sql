WITH extremes AS (
  SELECT country, year,
    if(hydro_twh + solar_twh + wind_twh IS NULL, [], list_sort([hydro_twh, solar_twh, wind_twh]))
      AS renewable,
    if(coal_ton + gas_m3 + oil_m3 IS NULL, [], list_sort([coal_ton, gas_m3, oil_m3])) AS fossil
  FROM energy_consumptions
),
struck AS (
  SELECT DISTINCT year, region_name, country FROM $named_disasters WHERE has_region AND has_country
)
SELECT struck.year, region_name, country AS country_name,
  earlier.year AS previous_year,
  earlier.renewable[3] AS previous_max_renewable, earlier.renewable[1] AS previous_min_renewable,
  earlier.fossil[3] AS previous_max_fossil, earlier.fossil[1] AS previous_min_fossil,
  later.year AS next_year,
  later.renewable[3] AS next_max_renewable, later.renewable[1] AS next_min_renewable,
  later.fossil[3] AS next_max_fossil, later.fossil[1] AS next_min_fossil
FROM struck JOIN extremes AS earlier USING (country) JOIN extremes AS later USING (country)
WHERE earlier.year = struck.year::BIGINT - 1 AND later.year = struck.year::BIGINT + 1
