WITH struck AS (
  SELECT year, country AS pays, count(*) AS disaster_count
  FROM $named_disasters
  WHERE has_region AND has_country
  GROUP BY ALL
)
SELECT year, pays AS country_name, disaster_count, policy_type,
  nullif(count(policy_index), 0) AS policy_count
FROM struck LEFT JOIN climate_policies USING (pays, year)
GROUP BY ALL
