WITH reports AS (
  SELECT DISTINCT ON (country, year) country, year, gas_emissions_ton AS tons, population,
    coal_ton + gas_m3 + oil_m3 AS fuel
  FROM energy_consumptions
  WHERE tons > 0 AND fuel > 0 AND population > 0 AND isfinite(tons + fuel)
  ORDER BY tons, population, fuel
),
growth AS (
  SELECT country, later.year, later.tons - earlier.tons AS change_ton,
    ln(later.tons / earlier.tons) AS of_tons, ln(later.fuel / earlier.fuel) AS of_fuel,
    ln(later.population / earlier.population) AS of_people,
    if(change_ton = 0, later.tons, change_ton / of_tons) AS log_mean
  FROM reports AS later JOIN reports AS earlier USING (country)
  WHERE earlier.year = later.year::BIGINT - 1
)
SELECT country, year, change_ton, log_mean * of_people AS population_effect_ton,
  log_mean * (of_fuel - of_people) AS fuel_use_effect_ton,
  log_mean * (of_tons - of_fuel) AS intensity_effect_ton
FROM growth
