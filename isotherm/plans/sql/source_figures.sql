-- The least reported figure per country, year and energy source.
SELECT country, year, source, min(figure) AS figure
FROM (
  UNPIVOT energy_consumptions
  ON hydro_twh, solar_twh, wind_twh, coal_ton, gas_m3, oil_m3, nuclear_twh
  INTO NAME source VALUE figure
)
WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
