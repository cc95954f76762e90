SELECT region_name, year, disaster_subgroup, count(*) AS disaster_count,
  max(disasterid) AS last_disasterid
FROM $named_disasters
GROUP BY ALL
