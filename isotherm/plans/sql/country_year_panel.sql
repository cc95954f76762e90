WITH temperatures AS (
  SELECT country, year(reading_date)::INTEGER AS year, avg(temperature) AS avg_temperature
  FROM $readings
  GROUP BY ALL
),
energy AS (
  SELECT country, year, min(gas_emissions_ton) AS emissions_ton, max(population) AS population
  FROM energy_consumptions
  GROUP BY ALL
),
policies AS (SELECT pays AS country, year, count(*) AS n FROM climate_policies GROUP BY ALL),
disasters AS (SELECT country, year, count(*) AS n FROM $named_disasters GROUP BY ALL)
SELECT country, year, avg_temperature, emissions_ton, population,
  coalesce(policies.n, 0) AS policy_count, coalesce(disasters.n, 0) AS disaster_count
FROM temperatures
FULL JOIN energy USING (country, year)
FULL JOIN policies USING (country, year)
FULL JOIN disasters USING (country, year)
WHERE country IS NOT NULL AND year IS NOT NULL
