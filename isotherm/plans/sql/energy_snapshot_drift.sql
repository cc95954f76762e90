WITH incoming AS (
  SELECT DISTINCT ON (country, year) country, year, gas_emissions_ton AS new_ton
  FROM energy_docs JOIN $usable_documents USING (doc)
  WHERE country IS NOT NULL AND year IS NOT NULL
  ORDER BY doc_id DESC
),
stored AS (
  SELECT country, year, min(gas_emissions_ton) AS old_ton, true AS is_stored
  FROM energy_consumptions
  GROUP BY country, year
)
SELECT year, count(*) FILTER (is_stored IS NULL) AS added_count,
  count(*) FILTER (is_stored AND new_ton IS NOT DISTINCT FROM old_ton) AS confirmed_count,
  count(*) FILTER (is_stored AND new_ton IS DISTINCT FROM old_ton) AS revised_count,
  sum(new_ton - old_ton) AS change_ton
FROM incoming LEFT JOIN stored USING (country, year)
GROUP BY year
