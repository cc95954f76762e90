SELECT name,
  count(*) FILTER (origin = 'reading') AS reading_count,
  count(*) FILTER (origin = 'energy') AS energy_count,
  count(*) FILTER (origin = 'policy') AS policy_count,
  count(*) FILTER (origin = 'disaster') AS disaster_count,
  bool_or(origin = 'list') AS is_listed
FROM $country_name_uses
WHERE name IS NOT NULL
GROUP BY name
