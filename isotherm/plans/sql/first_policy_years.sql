SELECT DISTINCT ON (country) pays AS country, year AS first_policy_year
FROM climate_policies
ORDER BY year
