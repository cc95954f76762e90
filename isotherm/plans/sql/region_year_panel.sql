WITH temperatures AS (
  SELECT coalesce(continent, region) AS continent, year(reading_date)::INTEGER AS year,
    avg(temperature) AS avg_temperature
  FROM $readings LEFT JOIN $temperature_continents USING (region)
  GROUP BY ALL
),
disasters AS (
  SELECT continent, year, count(*) AS n FROM $named_disasters WHERE has_region GROUP BY ALL
)
SELECT continent AS region, year, avg_temperature, emissions_ton,
  coalesce(policy_count, 0) AS policy_count, coalesce(disasters.n, 0) AS disaster_count
FROM temperatures
FULL JOIN $energy_by_continent USING (continent, year)
FULL JOIN $policies_by_continent USING (continent, year)
FULL JOIN disasters USING (continent, year)
WHERE continent IS NOT NULL AND year IS NOT NULL
