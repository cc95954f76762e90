-- One row for each use of a country name in any source.
SELECT country AS name, 'reading' AS origin FROM $readings
UNION ALL SELECT country, 'energy' FROM energy_consumptions
UNION ALL SELECT pays, 'policy' FROM climate_policies
UNION ALL SELECT name, 'disaster' FROM disaster JOIN country USING (countryid)
UNION ALL SELECT name, 'list' FROM country
