WITH totals AS MATERIALIZED $energy_by_continent
SELECT later.continent AS region, later.year, policy_count,
  later.fossil - earlier.fossil AS fossil_delta,
  later.renewable - earlier.renewable AS renewable_delta
FROM totals AS later
LEFT JOIN $policies_by_continent USING (continent, year)
JOIN totals AS earlier
  ON earlier.continent = later.continent AND later.year::BIGINT - earlier.year = 1
