SELECT year, region_name, country AS country_name, disaster_type, disaster_subtype,
  disaster_subgroup
FROM $disasters_under_every_subgroup
