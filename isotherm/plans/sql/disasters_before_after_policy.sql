SELECT country, if(year < first_policy_year, 'before', 'after') AS policy_period,
  disaster_subgroup, disaster_type, count(*) AS disaster_count
FROM $named_disasters JOIN $first_policy_years USING (country)
WHERE has_subgroup AND has_type
GROUP BY ALL
