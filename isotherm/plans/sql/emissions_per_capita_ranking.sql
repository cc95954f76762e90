WITH ranked AS (
  SELECT country, year, min(gas_emissions_ton / population) AS per_capita_ton,
    rank() OVER (PARTITION BY year ORDER BY per_capita_ton DESC) AS year_rank
  FROM energy_consumptions
  WHERE country IS NOT NULL AND year IS NOT NULL AND gas_emissions_ton IS NOT NULL
    AND population > 0
  GROUP BY country, year
)
SELECT later.*, earlier.year_rank - later.year_rank AS rank_change
FROM ranked AS later
LEFT JOIN ranked AS earlier
  ON earlier.country = later.country AND earlier.year = later.year::BIGINT - 1
