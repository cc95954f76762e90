WITH figures AS MATERIALIZED $source_figures,
struck AS (
  SELECT DISTINCT region_name, country, year, disaster_type
  FROM $named_disasters
  WHERE has_region AND has_type
)
SELECT region_name, disaster_type, source, count(*) AS case_count,
  avg(later.figure / earlier.figure - 1) AS mean_change
FROM struck JOIN figures AS earlier USING (country) JOIN figures AS later USING (country, source)
WHERE earlier.year = struck.year::BIGINT - 1 AND later.year = struck.year::BIGINT + 1
  AND earlier.figure > 0
GROUP BY ALL
