SELECT report, year, count(*) AS row_count, sum(measure::DOUBLE) AS measure_total
FROM (
  SELECT 'policies_by_temperature', year, policy_count FROM $policies_by_temperature
  UNION ALL
  SELECT 'temperature_rise_vs_disasters', year, disaster_count FROM $temperature_rise_vs_disasters
  UNION ALL
  SELECT 'disasters_before_after_policy', NULL, disaster_count FROM $disasters_before_after_policy
  UNION ALL
  SELECT 'policies_with_disaster_counts', year, disaster_count FROM $policies_with_disaster_counts
  UNION ALL
  SELECT 'energy_around_disasters', year, next_max_fossil FROM $energy_around_disasters
  UNION ALL
  SELECT 'disaster_temperature_range', NULL, min_temp FROM $disaster_temperature_range
  UNION ALL
  SELECT 'policy_delay_to_lower_emissions', NULL, avg_delay_years
  FROM $policy_delay_to_lower_emissions
  UNION ALL
  SELECT 'policy_disaster_lag', NULL, avg_delay_years FROM $policy_disaster_lag
) AS published (report, year, measure)
GROUP BY ALL
