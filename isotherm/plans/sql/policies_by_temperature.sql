SELECT policy_type, sector, country, year, avgtemperature, count(*) AS policy_count
FROM (SELECT *, pays AS country FROM climate_policies) JOIN $yearly_means USING (country, year)
GROUP BY ALL
