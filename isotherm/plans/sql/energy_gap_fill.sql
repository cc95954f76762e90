WITH known AS MATERIALIZED (FROM $yearly_emissions WHERE year BETWEEN 1900 AND 2100),
calendar AS (
  SELECT country, unnest(generate_series(min(year), max(year)))::INTEGER AS year
  FROM known
  GROUP BY country
)
SELECT calendar.*,
  CASE
    WHEN earlier.year = later.year THEN earlier.emissions_ton
    ELSE earlier.emissions_ton + (later.emissions_ton - earlier.emissions_ton)
      * (calendar.year - earlier.year) / (later.year - earlier.year)
  END AS emissions_ton,
  earlier.year < later.year AS is_filled
FROM calendar
ASOF JOIN known AS earlier ON earlier.country = calendar.country AND calendar.year >= earlier.year
ASOF JOIN known AS later ON later.country = calendar.country AND calendar.year <= later.year
