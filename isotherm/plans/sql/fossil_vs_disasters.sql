SELECT continent AS region, year, any_value(fossil) AS total_fossil, count(*) AS total_disasters,
  count(*) FILTER (disaster_subgroup = 'Biological') AS biological_disasters,
  count(*) FILTER (disaster_subgroup = 'Climatological') AS climatological_disasters,
  count(*) FILTER (disaster_subgroup = 'Geophysical') AS geophysical_disasters,
  count(*) FILTER (disaster_subgroup = 'Hydrological') AS hydrological_disasters,
  count(*) FILTER (disaster_subgroup = 'Meteorological') AS meteorological_disasters
FROM $energy_by_continent JOIN $named_disasters USING (continent, year)
WHERE has_country AND has_region AND has_subgroup AND has_type AND has_subtype
GROUP BY ALL
