SELECT country, year, min(gas_emissions_ton) AS emissions_ton
FROM energy_consumptions
WHERE country IS NOT NULL AND year IS NOT NULL AND gas_emissions_ton IS NOT NULL
GROUP BY ALL
