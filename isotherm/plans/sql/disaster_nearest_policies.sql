WITH pairs AS (
  SELECT disasterid, country, event.year, policy.year AS policy_year,
    min(policy.year) FILTER (policy.year > event.year) OVER (PARTITION BY disasterid) AS next_year
  FROM $named_disasters AS event LEFT JOIN climate_policies AS policy ON pays = country
)
SELECT disasterid, country, year,
  count(*) FILTER (policy_year <= year) AS policies_so_far,
  max(policy_year) FILTER (policy_year <= year) AS last_policy_year,
  min(next_year) AS next_policy_year,
  count(*) FILTER (policy_year = next_year) AS next_policy_count
FROM pairs
GROUP BY disasterid, country, year
