SELECT if(region = 'Europe/Asia', 'Europe', region) AS continent, year,
  sum(coal_ton + gas_m3 + oil_m3) AS fossil,
  sum(hydro_twh + solar_twh + wind_twh + nuclear_twh) AS renewable,
  sum(gas_emissions_ton) AS emissions_ton
FROM energy_consumptions
GROUP BY ALL
