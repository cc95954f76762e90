SELECT if(region = 'Europe/Asia', 'Europe', region) AS region, year, count(*) AS doc_count,
  sum(coal_ton + gas_m3 + oil_m3) AS fossil_total,
  sum(hydro_twh + solar_twh + wind_twh + nuclear_twh) AS renewable_total
FROM $energy_current_documents
GROUP BY 1, 2
