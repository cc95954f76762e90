SELECT year, region_name, country AS country_name, disaster_type, disaster_subtype,
  disaster_subgroup
FROM $named_disasters
WHERE has_country AND has_region AND has_subgroup AND has_type AND has_subtype
