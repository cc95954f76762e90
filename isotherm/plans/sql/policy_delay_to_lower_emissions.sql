SELECT policy_type, avg(report.year::BIGINT - baseline.year) AS avg_delay_years
FROM (SELECT pays AS country, year, policy_type FROM climate_policies)
JOIN $yearly_emissions AS baseline USING (country, year)
JOIN energy_consumptions AS report USING (country)
WHERE report.year::BIGINT - baseline.year BETWEEN 0 AND 5 AND gas_emissions_ton < emissions_ton
GROUP BY ALL
