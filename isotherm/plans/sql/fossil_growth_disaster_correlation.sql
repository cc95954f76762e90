WITH report AS MATERIALIZED $fossil_vs_disasters,
years AS (
  SELECT later.*, later.total_fossil / earlier.total_fossil - 1 AS growth
  FROM report AS later JOIN report AS earlier USING (region)
  WHERE earlier.year = later.year::BIGINT - 1 AND earlier.total_fossil > 0 AND growth IS NOT NULL
)
SELECT region, count(*) AS year_count, avg(growth) AS mean_growth,
  first(year ORDER BY growth DESC, year) AS peak_year,
  CASE
    WHEN count(*) >= 3 AND var_pop(total_disasters) > 0 AND var_pop(growth) > 1e-24
    THEN corr(growth, total_disasters)
  END AS correlation
FROM years
GROUP BY region
