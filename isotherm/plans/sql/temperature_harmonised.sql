SELECT coalesce(continent, region) AS region, country, year, avgtemperature
FROM $yearly_means LEFT JOIN $temperature_continents USING (region)
